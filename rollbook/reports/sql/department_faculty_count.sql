-- Teachers per department, largest first.
SELECT dept_name, (SELECT count(*) FROM faculty WHERE faculty.dept_id = department.dept_id) AS faculty_count
FROM department
ORDER BY faculty_count DESC, dept_name NULLS FIRST
