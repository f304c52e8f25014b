-- An INSERT record for every enrollment.
SELECT (SELECT coalesce(max(audit_id), 0) FROM enrollment_audit) + row_number() OVER (ORDER BY enrollment_id) AS audit_id,
       enrollment_id, student_id, offering_id, 'INSERT' AS action_type, TIMESTAMP '2025-01-15 12:00:00' AS action_date,
       'registrar' AS changed_by
FROM (SELECT DISTINCT * FROM enrollment) e
