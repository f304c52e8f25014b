-- The first rule that each submitted enrollment breaks.
WITH submitted AS (
    SELECT request_seq,
           list_filter(assignments, lambda a: a.column_name = 'enrollment_id')[-1].raw_value AS enrollment_id,
           list_filter(assignments, lambda a: a.column_name = 'student_id')[-1].raw_value AS student_id,
           list_filter(assignments, lambda a: a.column_name = 'offering_id')[-1].raw_value AS offering_id,
           list_filter(assignments, lambda a: a.column_name = 'grade')[-1].raw_value AS grade,
           list_filter(assignments, lambda a: a.column_name = 'enrollment_date')[-1].raw_value AS typed,
           CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') AND typed >= '0001'
                THEN try_cast(typed AS DATE) END AS enrollment_date,
           list_filter(assignments, lambda a: a.column_name = 'status')[-1] AS status_entry,
           if(status_entry IS NULL, 'Active', status_entry['raw_value']) AS status
    FROM change_requests WHERE table_name = 'enrollment' AND action_type = 'INSERT'
), everyone AS (
    SELECT enrollment_id, student_id, offering_id FROM submitted
    UNION ALL
    SELECT enrollment_id, student_id, offering_id FROM enrollment
)
SELECT request_seq, enrollment_id, status,
       CASE WHEN enrollment_id IS NULL OR student_id IS NULL OR offering_id IS NULL OR typed IS NULL THEN 'not_null'
            WHEN length(enrollment_id) > 15 OR length(offering_id) > 15 OR length(student_id) > 10
                OR length(grade) > 2 OR length(status) > 20 THEN 'length'
            WHEN enrollment_date IS NULL THEN 'type'
            WHEN (SELECT count(*) FROM everyone e WHERE e.enrollment_id = r.enrollment_id) > 1 THEN 'primary_key'
            WHEN (SELECT count(*) FROM everyone e WHERE e.student_id = r.student_id AND e.offering_id = r.offering_id) > 1
                THEN 'unique'
            WHEN NOT EXISTS (FROM student s WHERE s.student_id = r.student_id)
                OR NOT EXISTS (FROM course_offering o WHERE o.offering_id = r.offering_id) THEN 'foreign_key'
       END AS error
FROM submitted r
