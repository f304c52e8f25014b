SELECT DISTINCT 'student' AS table_name, 'email_format' AS rule, student_id AS row_key, email AS value
FROM student
WHERE email NOT LIKE '%@%.%'
