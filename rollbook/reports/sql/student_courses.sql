-- Every enrollment with its student, course, teacher and grade.
SELECT student_id, s.first_name || ' ' || s.last_name AS student_name, course_id, course_title, schedule,
       faculty_id, f.first_name || ' ' || f.last_name AS faculty_name, grade
FROM (SELECT DISTINCT * FROM enrollment) e
JOIN (SELECT DISTINCT student_id, first_name, last_name FROM student) s USING (student_id)
JOIN course_offering o USING (offering_id)
JOIN course c USING (course_id)
JOIN faculty f USING (faculty_id)
