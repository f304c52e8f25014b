-- The size of every table and view.
SELECT 'student_courses' AS name, 'view' AS kind, 8 AS column_count, count(*) AS row_count
FROM (SELECT DISTINCT * FROM enrollment) e
JOIN (SELECT DISTINCT student_id, first_name, last_name FROM student) s USING (student_id)
JOIN course_offering o USING (offering_id)
JOIN course c USING (course_id)
JOIN faculty f USING (faculty_id)
UNION ALL
SELECT 'department_summary', 'view', 5, count(*) FROM department
UNION ALL
SELECT 'department', 'table', 6, count(*) FROM department
UNION ALL
SELECT 'semester', 'table', 4, count(*) FROM semester
UNION ALL
SELECT 'faculty', 'table', 8, count(*) FROM faculty
UNION ALL
SELECT 'student', 'table', 9, count(*) FROM student
UNION ALL
SELECT 'course', 'table', 5, count(*) FROM course
UNION ALL
SELECT 'course_offering', 'table', 7, count(*) FROM course_offering
UNION ALL
SELECT 'enrollment', 'table', 6, count(*) FROM enrollment
UNION ALL
SELECT 'attendance', 'table', 4, count(*) FROM attendance
UNION ALL
SELECT 'enrollment_audit', 'table', 7, count(*) FROM enrollment_audit
