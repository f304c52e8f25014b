-- Courses whose credits are not above zero.
SELECT 'course' AS table_name, 'credits_positive' AS rule, course_id AS row_key, credits::VARCHAR AS value
FROM course
WHERE credits <= 0
