-- Submitted values that do not fit their column. A numeric kind is a length in characters.
WITH declared(table_name, column_name, kind) AS (
    VALUES ('department', 'dept_id', '5'), ('department', 'dept_name', '50'), ('department', 'hod_name', '100'),
           ('department', 'office_location', '50'), ('department', 'contact_phone', '15'),
           ('department', 'established_date', 'date'), ('semester', 'semester_id', '10'),
           ('semester', 'semester_name', '20'), ('semester', 'start_date', 'date'),
           ('semester', 'end_date', 'date'), ('faculty', 'faculty_id', '10'), ('faculty', 'first_name', '50'),
           ('faculty', 'last_name', '50'), ('faculty', 'dept_id', '5'), ('faculty', 'email', '100'),
           ('faculty', 'phone', '15'), ('faculty', 'hire_date', 'date'), ('faculty', 'specialization', '100'),
           ('student', 'student_id', '10'), ('student', 'first_name', '50'), ('student', 'last_name', '50'),
           ('student', 'dept_id', '5'), ('student', 'email', '100'), ('student', 'phone', '15'),
           ('student', 'dob', 'date'), ('student', 'address', 'text'), ('student', 'enrollment_date', 'date'),
           ('course', 'course_id', '10'), ('course', 'course_title', '100'), ('course', 'dept_id', '5'),
           ('course', 'credits', 'int'), ('course', 'description', 'text'),
           ('course_offering', 'offering_id', '15'), ('course_offering', 'course_id', '10'),
           ('course_offering', 'semester_id', '10'), ('course_offering', 'faculty_id', '10'),
           ('course_offering', 'classroom', '20'), ('course_offering', 'schedule', '50'),
           ('course_offering', 'max_capacity', 'int'), ('enrollment', 'enrollment_id', '15'),
           ('enrollment', 'student_id', '10'), ('enrollment', 'offering_id', '15'),
           ('enrollment', 'enrollment_date', 'date'), ('enrollment', 'grade', '2'), ('enrollment', 'status', '20'),
           ('attendance', 'attendance_id', 'bigint'), ('attendance', 'enrollment_id', '15'),
           ('attendance', 'attendance_date', 'date'), ('attendance', 'status', 'string'),
           ('enrollment_audit', 'audit_id', 'bigint'), ('enrollment_audit', 'enrollment_id', '15'),
           ('enrollment_audit', 'student_id', '10'), ('enrollment_audit', 'offering_id', '15'),
           ('enrollment_audit', 'action_type', '10'), ('enrollment_audit', 'action_date', 'timestamp_ntz'),
           ('enrollment_audit', 'changed_by', '50')
), submitted AS (
    SELECT request_seq, table_name, column_name, kind,
           list_filter(assignments, lambda a: a.column_name = declared.column_name)[-1].raw_value AS value
    FROM change_requests JOIN declared USING (table_name)
    WHERE action_type IN ('INSERT', 'UPDATE')
)
SELECT request_seq, table_name, column_name,
       CASE WHEN kind = 'date' THEN 'date' WHEN kind LIKE '%int' THEN 'integer' ELSE 'length' END AS rule, value
FROM submitted
WHERE value IS NOT NULL AND CASE kind
    WHEN 'date' THEN CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
                THEN try_cast(value AS DATE) END IS NULL
    WHEN 'int' THEN NOT regexp_full_match(value, '[+-]?\d+') OR try_cast(value AS INT) IS NULL
    WHEN 'bigint' THEN NOT regexp_full_match(value, '[+-]?\d+') OR try_cast(value AS BIGINT) IS NULL
    WHEN 'text' THEN strlen(value) > 65535
    ELSE length(value) > try_cast(kind AS INT) END
