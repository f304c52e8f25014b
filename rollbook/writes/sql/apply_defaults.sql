-- The submitted enrollments as typed rows.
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
)
SELECT request_seq, enrollment_id, student_id, offering_id, enrollment_date, grade, status FROM submitted
