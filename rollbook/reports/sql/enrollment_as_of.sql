-- The enrollments that existed at the start of October 2023.
WITH trail AS (
    SELECT * FROM enrollment_audit
    WHERE enrollment_id IS NOT NULL AND action_date IS NOT NULL AND action_type IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT enrollment_id, student_id, offering_id, action_date AS last_changed
FROM trail
WHERE action_date <= TIMESTAMP '2023-10-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY action_date DESC, audit_id DESC) = 1
    AND action_type <> 'DELETE'
