-- Stored grades that are off the scale.
SELECT DISTINCT 'enrollment' AS table_name, 'valid_grade' AS rule, enrollment_id AS row_key, grade AS value
FROM enrollment
WHERE lower(strip_accents(grade)) NOT IN ('a', 'a-', 'b+', 'b', 'b-', 'c+', 'c', 'c-', 'd+', 'd', 'f', 'i', 'w')
