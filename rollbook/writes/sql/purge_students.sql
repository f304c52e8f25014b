-- What is removed with each student whose deletion is requested.
WITH purged AS (
    SELECT student_id, count(*) AS student_rows
    FROM student
    WHERE student_id IN (SELECT row_key FROM change_requests WHERE table_name = 'student' AND action_type = 'DELETE')
    GROUP BY ALL
)
SELECT student_id, student_rows, count(DISTINCT enrollment_id) AS enrollments, count(DISTINCT attendance_id) AS marks
FROM purged
LEFT JOIN enrollment USING (student_id)
LEFT JOIN attendance USING (enrollment_id)
GROUP BY ALL
