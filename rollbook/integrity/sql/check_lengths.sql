-- Strings longer than their column allows.
WITH sizes(table_name, rule, row_key, size, max_size) AS (
    SELECT 'department', 'dept_id', dept_id, length(dept_id), 5 FROM department
    UNION ALL SELECT 'department', 'dept_name', dept_id, length(dept_name), 50 FROM department
    UNION ALL SELECT 'department', 'hod_name', dept_id, length(hod_name), 100 FROM department
    UNION ALL SELECT 'department', 'office_location', dept_id, length(office_location), 50 FROM department
    UNION ALL SELECT 'department', 'contact_phone', dept_id, length(contact_phone), 15 FROM department
    UNION ALL SELECT 'semester', 'semester_id', semester_id, length(semester_id), 10 FROM semester
    UNION ALL SELECT 'semester', 'semester_name', semester_id, length(semester_name), 20 FROM semester
    UNION ALL SELECT 'faculty', 'faculty_id', faculty_id, length(faculty_id), 10 FROM faculty
    UNION ALL SELECT 'faculty', 'first_name', faculty_id, length(first_name), 50 FROM faculty
    UNION ALL SELECT 'faculty', 'last_name', faculty_id, length(last_name), 50 FROM faculty
    UNION ALL SELECT 'faculty', 'dept_id', faculty_id, length(dept_id), 5 FROM faculty
    UNION ALL SELECT 'faculty', 'email', faculty_id, length(email), 100 FROM faculty
    UNION ALL SELECT 'faculty', 'phone', faculty_id, length(phone), 15 FROM faculty
    UNION ALL SELECT 'faculty', 'specialization', faculty_id, length(specialization), 100 FROM faculty
    UNION ALL SELECT 'student', 'student_id', student_id, length(student_id), 10 FROM student
    UNION ALL SELECT 'student', 'first_name', student_id, length(first_name), 50 FROM student
    UNION ALL SELECT 'student', 'last_name', student_id, length(last_name), 50 FROM student
    UNION ALL SELECT 'student', 'dept_id', student_id, length(dept_id), 5 FROM student
    UNION ALL SELECT 'student', 'email', student_id, length(email), 100 FROM student
    UNION ALL SELECT 'student', 'phone', student_id, length(phone), 15 FROM student
    UNION ALL SELECT 'student', 'address', student_id, strlen(address), 65535 FROM student
    UNION ALL SELECT 'course', 'course_id', course_id, length(course_id), 10 FROM course
    UNION ALL SELECT 'course', 'course_title', course_id, length(course_title), 100 FROM course
    UNION ALL SELECT 'course', 'dept_id', course_id, length(dept_id), 5 FROM course
    UNION ALL SELECT 'course', 'description', course_id, strlen(description), 65535 FROM course
    UNION ALL SELECT 'course_offering', 'offering_id', offering_id, length(offering_id), 15 FROM course_offering
    UNION ALL SELECT 'course_offering', 'course_id', offering_id, length(course_id), 10 FROM course_offering
    UNION ALL SELECT 'course_offering', 'semester_id', offering_id, length(semester_id), 10 FROM course_offering
    UNION ALL SELECT 'course_offering', 'faculty_id', offering_id, length(faculty_id), 10 FROM course_offering
    UNION ALL SELECT 'course_offering', 'classroom', offering_id, length(classroom), 20 FROM course_offering
    UNION ALL SELECT 'course_offering', 'schedule', offering_id, length(schedule), 50 FROM course_offering
    UNION ALL SELECT 'enrollment', 'enrollment_id', enrollment_id, length(enrollment_id), 15 FROM enrollment
    UNION ALL SELECT 'enrollment', 'student_id', enrollment_id, length(student_id), 10 FROM enrollment
    UNION ALL SELECT 'enrollment', 'offering_id', enrollment_id, length(offering_id), 15 FROM enrollment
    UNION ALL SELECT 'enrollment', 'grade', enrollment_id, length(grade), 2 FROM enrollment
    UNION ALL SELECT 'enrollment', 'status', enrollment_id, length(status), 20 FROM enrollment
    UNION ALL SELECT 'attendance', 'enrollment_id', attendance_id::VARCHAR, length(enrollment_id), 15 FROM attendance
    UNION ALL SELECT 'enrollment_audit', 'enrollment_id', audit_id::VARCHAR, length(enrollment_id), 15 FROM enrollment_audit
    UNION ALL SELECT 'enrollment_audit', 'student_id', audit_id::VARCHAR, length(student_id), 10 FROM enrollment_audit
    UNION ALL SELECT 'enrollment_audit', 'offering_id', audit_id::VARCHAR, length(offering_id), 15 FROM enrollment_audit
    UNION ALL SELECT 'enrollment_audit', 'action_type', audit_id::VARCHAR, length(action_type), 10 FROM enrollment_audit
    UNION ALL SELECT 'enrollment_audit', 'changed_by', audit_id::VARCHAR, length(changed_by), 50 FROM enrollment_audit
)
SELECT * REPLACE (size::INT AS size) FROM sizes WHERE size > max_size
