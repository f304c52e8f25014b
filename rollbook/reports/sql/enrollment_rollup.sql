-- Enrollments, students and credits by department and semester, with totals.
SELECT ['department_semester', 'department', 'semester', 'total'][grouping(dept_id, semester_id) + 1] AS level,
       dept_id, semester_id, count(*) AS enrollments, count(DISTINCT student_id) AS students,
       coalesce(sum(credits), 0)::BIGINT AS credits
FROM (SELECT DISTINCT * FROM enrollment) e
JOIN course_offering USING (offering_id)
JOIN course USING (course_id)
WHERE dept_id IS NOT NULL AND semester_id IS NOT NULL
GROUP BY CUBE (dept_id, semester_id)
