-- The outcome of every arriving student.
WITH arrivals AS (
    SELECT request_seq, delivery_no,
           list_filter(assignments, lambda a: a.column_name = 'student_id')[-1].raw_value AS student_id,
           list_filter(assignments, lambda a: a.column_name = 'email')[-1].raw_value AS email,
           CASE WHEN email NOT LIKE '%@%.%' THEN 'invalid_email'
                WHEN student_id IS NULL OR email IS NULL THEN 'missing_value' END AS fault
    FROM change_requests WHERE table_name = 'student' AND action_type = 'INSERT'
)
SELECT request_seq, student_id, email,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN EXISTS (FROM student s WHERE s.student_id = r.student_id)
                OR row_number() OVER (PARTITION BY student_id, fault ORDER BY delivery_no, request_seq) > 1
                THEN 'duplicate_id'
            ELSE 'stored' END AS outcome
FROM arrivals r
