-- The rows read, accepted and quarantined when the raw tables are loaded.
WITH accepted_department AS (
    FROM department
    QUALIFY count(dept_id) OVER (PARTITION BY dept_id) = 1
        AND count(*) OVER (PARTITION BY lower(strip_accents(dept_name))) = 1
        AND dept_name IS NOT NULL
        AND (length(dept_id) > 5 OR length(dept_name) > 50 OR length(hod_name) > 100
             OR length(office_location) > 50 OR length(contact_phone) > 15) IS NOT TRUE
), accepted_semester AS (
    FROM semester
    QUALIFY count(semester_id) OVER (PARTITION BY semester_id) = 1
        AND semester_name IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
        AND (length(semester_id) > 10 OR length(semester_name) > 20) IS NOT TRUE
        AND end_date > start_date
), accepted_faculty AS (
    FROM faculty
    QUALIFY count(faculty_id) OVER (PARTITION BY faculty_id) = 1
        AND count(*) OVER (PARTITION BY lower(strip_accents(email))) = 1
        AND first_name IS NOT NULL AND last_name IS NOT NULL AND dept_id IS NOT NULL AND email IS NOT NULL
        AND (length(faculty_id) > 10 OR length(first_name) > 50 OR length(last_name) > 50 OR length(dept_id) > 5
             OR length(email) > 100 OR length(phone) > 15
             OR length(specialization) > 100) IS NOT TRUE
        AND dept_id IN (SELECT dept_id FROM accepted_department)
), accepted_student AS (
    FROM student
    QUALIFY count(student_id) OVER (PARTITION BY student_id) = 1
        AND count(*) OVER (PARTITION BY lower(strip_accents(email))) = 1
        AND first_name IS NOT NULL AND last_name IS NOT NULL AND dept_id IS NOT NULL AND email IS NOT NULL
        AND (length(student_id) > 10 OR length(first_name) > 50 OR length(last_name) > 50 OR length(dept_id) > 5
             OR length(email) > 100 OR length(phone) > 15 OR strlen(address) > 65535) IS NOT TRUE
        AND dept_id IN (SELECT dept_id FROM accepted_department)
        AND email LIKE '%@%.%'
), accepted_course AS (
    FROM course
    QUALIFY count(course_id) OVER (PARTITION BY course_id) = 1
        AND course_title IS NOT NULL AND dept_id IS NOT NULL AND credits IS NOT NULL
        AND (length(course_id) > 10 OR length(course_title) > 100 OR length(dept_id) > 5
             OR strlen(description) > 65535) IS NOT TRUE
        AND dept_id IN (SELECT dept_id FROM accepted_department)
        AND credits > 0
), accepted_course_offering AS (
    FROM course_offering
    QUALIFY count(offering_id) OVER (PARTITION BY offering_id) = 1
        AND count(*) OVER (PARTITION BY course_id, semester_id, faculty_id) = 1
        AND course_id IS NOT NULL AND semester_id IS NOT NULL AND faculty_id IS NOT NULL
        AND (length(offering_id) > 15 OR length(course_id) > 10 OR length(semester_id) > 10
             OR length(faculty_id) > 10 OR length(classroom) > 20
             OR length(schedule) > 50) IS NOT TRUE
        AND course_id IN (SELECT course_id FROM accepted_course)
        AND semester_id IN (SELECT semester_id FROM accepted_semester)
        AND faculty_id IN (SELECT faculty_id FROM accepted_faculty)
), accepted_enrollment AS (
    FROM enrollment
    QUALIFY count(enrollment_id) OVER (PARTITION BY enrollment_id) = 1
        AND count(*) OVER (PARTITION BY student_id, offering_id) = 1
        AND student_id IS NOT NULL AND offering_id IS NOT NULL AND enrollment_date IS NOT NULL
        AND (length(enrollment_id) > 15 OR length(student_id) > 10 OR length(offering_id) > 15
             OR length(grade) > 2 OR length(status) > 20) IS NOT TRUE
        AND student_id IN (SELECT student_id FROM accepted_student)
        AND offering_id IN (SELECT offering_id FROM accepted_course_offering)
), accepted_attendance AS (
    FROM attendance
    QUALIFY count(attendance_id) OVER (PARTITION BY attendance_id) = 1
        AND count(*) OVER (PARTITION BY enrollment_id, attendance_date) = 1
        AND enrollment_id IS NOT NULL AND attendance_date IS NOT NULL AND status IS NOT NULL
        AND (length(enrollment_id) > 15) IS NOT TRUE
        AND enrollment_id IN (SELECT enrollment_id FROM accepted_enrollment)
        AND lower(strip_accents(status)) IN ('present', 'absent', 'late')
), counts(table_name, rows_read, rows_accepted) AS (
    SELECT 'department', count(*), (SELECT count(*) FROM accepted_department) FROM department
    UNION ALL SELECT 'semester', count(*), (SELECT count(*) FROM accepted_semester) FROM semester
    UNION ALL SELECT 'faculty', count(*), (SELECT count(*) FROM accepted_faculty) FROM faculty
    UNION ALL SELECT 'student', count(*), (SELECT count(*) FROM accepted_student) FROM student
    UNION ALL SELECT 'course', count(*), (SELECT count(*) FROM accepted_course) FROM course
    UNION ALL SELECT 'course_offering', count(*), (SELECT count(*) FROM accepted_course_offering) FROM course_offering
    UNION ALL SELECT 'enrollment', count(*), (SELECT count(*) FROM accepted_enrollment) FROM enrollment
    UNION ALL SELECT 'attendance', count(*), (SELECT count(*) FROM accepted_attendance) FROM attendance
)
SELECT *, rows_read - rows_accepted AS rows_quarantined FROM counts
UNION ALL
SELECT 'enrollment_audit', 0, count(*), 0 FROM accepted_enrollment
