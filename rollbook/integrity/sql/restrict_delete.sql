-- Deletes and key changes of parent rows, and whether children block them.
WITH parents(table_name, key_name) AS (
    VALUES ('department', 'dept_id'), ('semester', 'semester_id'), ('faculty', 'faculty_id'),
           ('student', 'student_id'), ('course', 'course_id'), ('course_offering', 'offering_id'),
           ('enrollment', 'enrollment_id')
), stored(table_name, row_key) AS (
    SELECT 'department', dept_id FROM department
    UNION SELECT 'semester', semester_id FROM semester
    UNION SELECT 'faculty', faculty_id FROM faculty
    UNION SELECT 'student', student_id FROM student
    UNION SELECT 'course', course_id FROM course
    UNION SELECT 'course_offering', offering_id FROM course_offering
    UNION SELECT 'enrollment', enrollment_id FROM enrollment
), referred(table_name, row_key) AS (
    SELECT 'department', dept_id FROM faculty
    UNION SELECT 'department', dept_id FROM student
    UNION SELECT 'department', dept_id FROM course
    UNION SELECT 'course', course_id FROM course_offering
    UNION SELECT 'semester', semester_id FROM course_offering
    UNION SELECT 'faculty', faculty_id FROM course_offering
    UNION SELECT 'student', student_id FROM enrollment
    UNION SELECT 'course_offering', offering_id FROM enrollment
    UNION SELECT 'enrollment', enrollment_id FROM attendance
), requests AS (
    SELECT *, list_filter(assignments, lambda a: a.column_name = key_name)[-1] AS new_key
    FROM change_requests JOIN parents USING (table_name)
)
SELECT request_seq, table_name, action_type, row_key, stored.row_key IS NOT NULL AS found,
       found AND referred.row_key IS NOT NULL AS blocked
FROM requests
LEFT JOIN stored USING (table_name, row_key)
LEFT JOIN referred USING (table_name, row_key)
WHERE action_type = 'DELETE'
   OR (action_type = 'UPDATE' AND new_key IS NOT NULL AND new_key.raw_value IS DISTINCT FROM row_key)
