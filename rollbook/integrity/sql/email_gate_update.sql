-- The email test on the row that each student update would leave.
WITH updates AS (
    SELECT request_seq, row_key AS student_id, list_filter(assignments, lambda a: a.column_name = 'email')[-1] AS entry
    FROM change_requests WHERE table_name = 'student' AND action_type = 'UPDATE'
), followed AS (
    SELECT request_seq, student_id, email AS stored_email,
           CASE WHEN entry IS NOT NULL THEN entry.raw_value ELSE coalesce((
               SELECT arg_max(p.entry.raw_value, p.request_seq) FROM updates p
               WHERE p.student_id = u.student_id AND p.request_seq < u.request_seq AND p.entry.raw_value LIKE '%@%.%'
           ), email) END AS new_email
    FROM updates u
    JOIN (SELECT DISTINCT student_id, email FROM student) USING (student_id)
)
SELECT *, CASE WHEN new_email NOT LIKE '%@%.%' THEN 'Invalid email format' END AS error FROM followed
