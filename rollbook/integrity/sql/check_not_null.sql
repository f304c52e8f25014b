-- Missing values in required columns.
WITH missing(table_name, rule, row_key) AS (
    SELECT 'department', 'dept_name', dept_id::VARCHAR FROM department WHERE dept_name IS NULL
    UNION ALL SELECT 'semester', 'semester_name', semester_id::VARCHAR FROM semester WHERE semester_name IS NULL
    UNION ALL SELECT 'semester', 'start_date', semester_id::VARCHAR FROM semester WHERE start_date IS NULL
    UNION ALL SELECT 'semester', 'end_date', semester_id::VARCHAR FROM semester WHERE end_date IS NULL
    UNION ALL SELECT 'faculty', 'first_name', faculty_id::VARCHAR FROM faculty WHERE first_name IS NULL
    UNION ALL SELECT 'faculty', 'last_name', faculty_id::VARCHAR FROM faculty WHERE last_name IS NULL
    UNION ALL SELECT 'faculty', 'dept_id', faculty_id::VARCHAR FROM faculty WHERE dept_id IS NULL
    UNION ALL SELECT 'faculty', 'email', faculty_id::VARCHAR FROM faculty WHERE email IS NULL
    UNION ALL SELECT 'student', 'first_name', student_id::VARCHAR FROM student WHERE first_name IS NULL
    UNION ALL SELECT 'student', 'last_name', student_id::VARCHAR FROM student WHERE last_name IS NULL
    UNION ALL SELECT 'student', 'dept_id', student_id::VARCHAR FROM student WHERE dept_id IS NULL
    UNION ALL SELECT 'student', 'email', student_id::VARCHAR FROM student WHERE email IS NULL
    UNION ALL SELECT 'course', 'course_title', course_id::VARCHAR FROM course WHERE course_title IS NULL
    UNION ALL SELECT 'course', 'dept_id', course_id::VARCHAR FROM course WHERE dept_id IS NULL
    UNION ALL SELECT 'course', 'credits', course_id::VARCHAR FROM course WHERE credits IS NULL
    UNION ALL SELECT 'course_offering', 'course_id', offering_id::VARCHAR FROM course_offering WHERE course_id IS NULL
    UNION ALL SELECT 'course_offering', 'semester_id', offering_id::VARCHAR FROM course_offering WHERE semester_id IS NULL
    UNION ALL SELECT 'course_offering', 'faculty_id', offering_id::VARCHAR FROM course_offering WHERE faculty_id IS NULL
    UNION ALL SELECT 'enrollment', 'student_id', enrollment_id::VARCHAR FROM enrollment WHERE student_id IS NULL
    UNION ALL SELECT 'enrollment', 'offering_id', enrollment_id::VARCHAR FROM enrollment WHERE offering_id IS NULL
    UNION ALL SELECT 'enrollment', 'enrollment_date', enrollment_id::VARCHAR FROM enrollment WHERE enrollment_date IS NULL
    UNION ALL SELECT 'attendance', 'enrollment_id', attendance_id::VARCHAR FROM attendance WHERE enrollment_id IS NULL
    UNION ALL SELECT 'attendance', 'attendance_date', attendance_id::VARCHAR FROM attendance WHERE attendance_date IS NULL
    UNION ALL SELECT 'attendance', 'status', attendance_id::VARCHAR FROM attendance WHERE status IS NULL
)
SELECT *, NULL::VARCHAR AS value FROM missing
