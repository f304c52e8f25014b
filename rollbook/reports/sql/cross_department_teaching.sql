-- What each department teaches to the students of every department.
SELECT c.dept_id AS teaching_dept_id, home_dept_id, count(*) AS enrollments, count(DISTINCT student_id) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY c.dept_id) AS share
FROM (SELECT DISTINCT * FROM enrollment) e
JOIN (SELECT student_id, min(dept_id) AS home_dept_id FROM student GROUP BY ALL) USING (student_id)
JOIN course_offering USING (offering_id)
JOIN course c USING (course_id)
WHERE c.dept_id IS NOT NULL AND home_dept_id IS NOT NULL
GROUP BY c.dept_id, home_dept_id
