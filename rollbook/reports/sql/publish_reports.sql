-- The number of rows in each standard report.
SELECT 'active_enrollments' AS report, least(count(*), 10) AS row_count
FROM (SELECT DISTINCT * FROM enrollment) e
JOIN (SELECT DISTINCT student_id, first_name, last_name FROM student) s USING (student_id)
JOIN course_offering o USING (offering_id)
JOIN course c USING (course_id)
JOIN faculty f USING (faculty_id)
WHERE lower(strip_accents(status)) = 'active'
UNION ALL
SELECT 'department_faculty_count', count(*) FROM department
UNION ALL
SELECT 'course_popularity', least(count(*), 5) FROM course SEMI JOIN course_offering USING (course_id)
UNION ALL
SELECT 'faculty_workload', count(*)
FROM (SELECT DISTINCT faculty_id, semester_id
      FROM course_offering JOIN faculty USING (faculty_id) JOIN course USING (course_id))
UNION ALL
SELECT 'student_roster', count(*) FROM (SELECT DISTINCT student_id, first_name, last_name FROM student)
UNION ALL
SELECT 'faculty_roster', count(*) FROM faculty
