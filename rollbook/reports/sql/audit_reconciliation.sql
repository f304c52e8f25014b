-- Where the enrollment table and the end of the audit trail disagree.
WITH trail AS (
    SELECT * FROM enrollment_audit
    WHERE enrollment_id IS NOT NULL AND action_date IS NOT NULL AND action_type IN ('INSERT', 'UPDATE', 'DELETE')
), latest AS (
    FROM trail QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY action_date DESC, audit_id DESC) = 1
)
SELECT enrollment_id,
       CASE WHEN audit_id IS NULL THEN 'unaudited'
            WHEN e.enrollment_id IS NULL THEN CASE WHEN action_type <> 'DELETE' THEN 'vanished' END
            WHEN action_type = 'DELETE' THEN 'deleted_but_present'
            WHEN e.student_id IS DISTINCT FROM latest.student_id
                OR e.offering_id IS DISTINCT FROM latest.offering_id THEN 'ids_differ' END AS finding,
       audit_id AS last_audit_id
FROM (SELECT DISTINCT * FROM enrollment) e
FULL JOIN latest USING (enrollment_id)
WHERE finding IS NOT NULL
