-- The distinct ids and names of students.
SELECT DISTINCT student_id, first_name, last_name FROM student
