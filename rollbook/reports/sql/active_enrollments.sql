-- The first ten active enrollments with student, course and teacher.
SELECT student_id, s.first_name || ' ' || s.last_name AS student_name, course_title, schedule,
       f.first_name AS faculty_first_name
FROM (SELECT DISTINCT * FROM enrollment) e
JOIN (SELECT DISTINCT student_id, first_name, last_name FROM student) s USING (student_id)
JOIN course_offering o USING (offering_id)
JOIN course c USING (course_id)
JOIN faculty f USING (faculty_id)
WHERE lower(strip_accents(status)) = 'active'
ORDER BY enrollment_id, student_name NULLS FIRST
LIMIT 10
