-- The result of every grade request.
SELECT request_seq, enrollment_id, grade,
       CASE WHEN NOT EXISTS (FROM enrollment e WHERE e.enrollment_id = r.enrollment_id)
                THEN 'Error: Enrollment record not found'
            WHEN lower(strip_accents(grade)) IN ('a', 'a-', 'b+', 'b', 'b-', 'c+', 'c', 'c-', 'd+', 'd', 'f', 'i', 'w')
                THEN 'Success: Grade updated to ' || grade
            ELSE 'Error: Invalid grade provided' END AS result
FROM grade_requests r
