-- Rows that share a department name or an email.
WITH held(table_name, rule, row_key, value) AS (
    SELECT 'department', 'dept_name', dept_id, dept_name FROM department
    UNION ALL SELECT 'faculty', 'email', faculty_id, email FROM faculty
    UNION ALL SELECT 'student', 'email', student_id, email FROM student
)
SELECT * FROM held
WHERE value IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY table_name, lower(strip_accents(value))) > 1
