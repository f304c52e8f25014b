-- Students without an active enrollment.
SELECT student_id, count(DISTINCT enrollment_id) AS past_enrollments, max(e.enrollment_date) AS last_enrollment_date
FROM student
LEFT JOIN enrollment e USING (student_id)
WHERE student_id IS NOT NULL
GROUP BY student_id
HAVING count(*) FILTER (lower(strip_accents(status)) = 'active') = 0
