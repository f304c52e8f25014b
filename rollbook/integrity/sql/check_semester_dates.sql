-- Semesters that do not end after they start.
SELECT 'semester' AS table_name, 'date_check' AS rule, semester_id AS row_key, start_date || '|' || end_date AS value
FROM semester
WHERE end_date <= start_date
