-- An UPDATE record for every successful grade request.
SELECT (SELECT coalesce(max(audit_id), 0) FROM enrollment_audit) + row_number() OVER (ORDER BY request_seq) AS audit_id,
       enrollment_id, student_id, offering_id, 'UPDATE' AS action_type, requested_at AS action_date,
       'registrar' AS changed_by
FROM grade_requests r
JOIN (SELECT DISTINCT * FROM enrollment) e USING (enrollment_id)
WHERE lower(strip_accents(r.grade)) IN ('a', 'a-', 'b+', 'b', 'b-', 'c+', 'c', 'c-', 'd+', 'd', 'f', 'i', 'w')
