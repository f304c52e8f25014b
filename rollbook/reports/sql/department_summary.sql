-- Students, teachers and courses per department.
SELECT dept_id, dept_name,
       (SELECT count(DISTINCT student_id) FROM student WHERE student.dept_id = d.dept_id) AS student_count,
       (SELECT count(*) FROM faculty WHERE faculty.dept_id = d.dept_id) AS faculty_count,
       (SELECT count(*) FROM course WHERE course.dept_id = d.dept_id) AS course_count
FROM department d
