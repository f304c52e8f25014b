-- One record for each enrollment on which the table and the end of the trail disagree.
WITH latest AS (
    SELECT * FROM enrollment_audit
    WHERE enrollment_id IS NOT NULL AND action_date IS NOT NULL AND action_type IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY action_date DESC, audit_id DESC) = 1
), repairs AS (
    SELECT DISTINCT e.enrollment_id, e.student_id, e.offering_id,
           CASE WHEN l.action_type <> 'DELETE' THEN 'UPDATE' ELSE 'INSERT' END AS action_type, l.action_date
    FROM enrollment e LEFT JOIN latest l USING (enrollment_id)
    WHERE coalesce(l.action_type, 'DELETE') = 'DELETE'
       OR e.student_id IS DISTINCT FROM l.student_id OR e.offering_id IS DISTINCT FROM l.offering_id
    UNION ALL
    SELECT enrollment_id, student_id, offering_id, 'DELETE', action_date
    FROM latest WHERE action_type <> 'DELETE' AND enrollment_id NOT IN (SELECT enrollment_id FROM enrollment)
)
SELECT (SELECT coalesce(max(audit_id), 0) FROM enrollment_audit)
           + row_number() OVER (ORDER BY enrollment_id) AS audit_id,
       enrollment_id, student_id, offering_id, action_type,
       greatest(action_date, TIMESTAMP '2025-01-15 12:00:00') AS action_date,
       'registrar' AS changed_by
FROM repairs
