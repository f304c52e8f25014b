-- Combinations that are stored under several ids.
WITH held(table_name, rule, row_key, parts) AS (
    SELECT 'course_offering', 'unique_offering', offering_id, [course_id, semester_id, faculty_id] FROM course_offering
    UNION SELECT 'enrollment', 'unique_enrollment', enrollment_id, [student_id, offering_id] FROM enrollment
    UNION SELECT 'attendance', 'unique_attendance', attendance_id::VARCHAR, [enrollment_id, attendance_date::VARCHAR]
    FROM attendance
)
SELECT table_name, rule, row_key, array_to_string(parts, '|') AS value
FROM held
WHERE list_count(parts) = len(parts)
QUALIFY count(*) OVER (PARTITION BY table_name, parts) > 1
