-- The email test on every student row.
SELECT student_id, email, CASE WHEN NOT regexp_matches(email, '(?s)@.*\.') THEN 'Invalid email format' END AS error
FROM student
