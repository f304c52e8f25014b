-- Marks with an unknown status.
SELECT DISTINCT 'attendance' AS table_name, 'valid_status' AS rule, attendance_id::VARCHAR AS row_key, status AS value
FROM attendance
WHERE lower(strip_accents(status)) NOT IN ('present', 'absent', 'late')
