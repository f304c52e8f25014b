-- The outcome of every request to delete an enrollment.
WITH requests AS (
    SELECT request_seq, row_key AS enrollment_id, requested_at,
           row_number() OVER (PARTITION BY row_key ORDER BY request_seq) AS attempt
    FROM change_requests WHERE table_name = 'enrollment' AND action_type = 'DELETE'
)
SELECT request_seq, enrollment_id,
       CASE WHEN e.enrollment_id IS NULL THEN 'not_found'
            WHEN marked.enrollment_id IS NOT NULL THEN 'blocked'
            WHEN attempt > 1 THEN 'not_found'
            ELSE 'deleted' END AS outcome,
       CASE WHEN outcome = 'deleted' THEN student_id END AS student_id,
       CASE WHEN outcome = 'deleted' THEN offering_id END AS offering_id
FROM requests
LEFT JOIN (SELECT DISTINCT * FROM enrollment) e USING (enrollment_id)
LEFT JOIN (SELECT DISTINCT enrollment_id FROM attendance) marked USING (enrollment_id)
