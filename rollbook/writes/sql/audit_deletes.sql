-- A DELETE record for every enrollment that a request removes.
WITH requests AS (
    SELECT request_seq, row_key AS enrollment_id, requested_at,
           row_number() OVER (PARTITION BY row_key ORDER BY request_seq) AS attempt
    FROM change_requests WHERE table_name = 'enrollment' AND action_type = 'DELETE'
)
SELECT (SELECT coalesce(max(audit_id), 0) FROM enrollment_audit) + row_number() OVER (ORDER BY request_seq) AS audit_id,
       enrollment_id, student_id, offering_id, 'DELETE' AS action_type, requested_at AS action_date,
       'registrar' AS changed_by
FROM requests
JOIN (SELECT DISTINCT * FROM enrollment) e USING (enrollment_id)
ANTI JOIN attendance USING (enrollment_id)
WHERE attempt = 1
