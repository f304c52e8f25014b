-- Null and repeated primary keys.
WITH keys(table_name, row_key) AS (
    SELECT 'department', dept_id::VARCHAR FROM department
    UNION ALL SELECT 'semester', semester_id::VARCHAR FROM semester
    UNION ALL SELECT 'faculty', faculty_id::VARCHAR FROM faculty
    UNION ALL SELECT 'student', student_id::VARCHAR FROM student
    UNION ALL SELECT 'course', course_id::VARCHAR FROM course
    UNION ALL SELECT 'course_offering', offering_id::VARCHAR FROM course_offering
    UNION ALL SELECT 'enrollment', enrollment_id::VARCHAR FROM enrollment
    UNION ALL SELECT 'attendance', attendance_id::VARCHAR FROM attendance
    UNION ALL SELECT 'enrollment_audit', audit_id::VARCHAR FROM enrollment_audit
)
SELECT table_name, if(row_key IS NULL, 'null_key', 'repeated_key') AS rule, row_key, count(*)::VARCHAR AS value
FROM keys
GROUP BY table_name, row_key
HAVING row_key IS NULL OR count(*) > 1
