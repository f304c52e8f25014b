-- The result of every enrollment request, in order of arrival.
WITH calls AS (
    SELECT *, row_number() OVER (ORDER BY delivery_no, request_seq) AS call_no,
           CASE WHEN NOT EXISTS (FROM student s WHERE s.student_id = r.student_id)
                    THEN 'Error: Student does not exist'
                WHEN NOT EXISTS (FROM course_offering o WHERE o.offering_id = r.offering_id)
                    THEN 'Error: Course offering does not exist'
                WHEN EXISTS (FROM enrollment e WHERE e.student_id = r.student_id AND e.offering_id = r.offering_id)
                    THEN 'Error: Student already enrolled in this course' END AS refusal
    FROM enroll_requests r
), seats AS (
    SELECT offering_id, max_capacity - count(DISTINCT enrollment_id) AS spare
    FROM course_offering LEFT JOIN enrollment USING (offering_id)
    GROUP BY offering_id, max_capacity
), queue AS (
    SELECT offering_id, student_id, spare, min(call_no) AS first_call, count(*) AS attempts,
           row_number() OVER (PARTITION BY offering_id ORDER BY min(call_no)) AS place
    FROM calls JOIN seats USING (offering_id)
    WHERE refusal IS NULL
    GROUP BY offering_id, student_id, spare
)
SELECT request_seq, delivery_no, student_id, offering_id,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN place > spare THEN 'Error: Course has reached maximum capacity'
            WHEN call_no > first_call THEN 'Error: Student already enrolled in this course'
            ELSE 'Success: Student enrolled successfully' END AS result
FROM calls
LEFT JOIN queue USING (offering_id, student_id)
