-- The validity periods of every enrollment.
WITH trail AS (
    SELECT * FROM enrollment_audit
    WHERE enrollment_id IS NOT NULL AND action_date IS NOT NULL AND action_type IN ('INSERT', 'UPDATE', 'DELETE')
), boundaries AS (
    FROM trail
    WINDOW w AS (PARTITION BY enrollment_id ORDER BY action_date, audit_id)
    QUALIFY action_type = 'DELETE'
        OR lag(action_type, 1, 'DELETE') OVER w = 'DELETE'
        OR lag(student_id) OVER w IS DISTINCT FROM student_id
        OR lag(offering_id) OVER w IS DISTINCT FROM offering_id
), closed AS (
    SELECT *, lead(action_date) OVER (PARTITION BY enrollment_id ORDER BY action_date, audit_id) AS valid_to
    FROM boundaries
)
SELECT enrollment_id, (row_number() OVER (PARTITION BY enrollment_id ORDER BY action_date, audit_id))::INT AS version,
       student_id, offering_id, action_date AS valid_from, valid_to
FROM closed
WHERE action_type <> 'DELETE'
