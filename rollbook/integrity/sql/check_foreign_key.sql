-- Rows whose parent is missing.
WITH unmatched(table_name, rule, row_key, value) AS (
    SELECT 'faculty', 'dept_id', faculty_id, dept_id FROM faculty ANTI JOIN department USING (dept_id)
    UNION ALL
    SELECT 'student', 'dept_id', student_id, dept_id FROM student ANTI JOIN department USING (dept_id)
    UNION ALL
    SELECT 'course', 'dept_id', course_id, dept_id FROM course ANTI JOIN department USING (dept_id)
    UNION ALL
    SELECT 'course_offering', 'course_id', offering_id, course_id FROM course_offering ANTI JOIN course USING (course_id)
    UNION ALL
    SELECT 'course_offering', 'semester_id', offering_id, semester_id FROM course_offering ANTI JOIN semester USING (semester_id)
    UNION ALL
    SELECT 'course_offering', 'faculty_id', offering_id, faculty_id FROM course_offering ANTI JOIN faculty USING (faculty_id)
    UNION ALL
    SELECT 'enrollment', 'student_id', enrollment_id, student_id FROM enrollment ANTI JOIN student USING (student_id)
    UNION ALL
    SELECT 'enrollment', 'offering_id', enrollment_id, offering_id FROM enrollment ANTI JOIN course_offering USING (offering_id)
    UNION ALL
    SELECT 'attendance', 'enrollment_id', attendance_id::VARCHAR, enrollment_id FROM attendance ANTI JOIN enrollment USING (enrollment_id)
)
SELECT * FROM unmatched WHERE value IS NOT NULL
