-- The result of every grade request, and whether its grade stands.
WITH results AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM enrollment e WHERE e.enrollment_id = r.enrollment_id)
                    THEN 'Error: Enrollment record not found'
                WHEN lower(strip_accents(grade)) IN ('a', 'a-', 'b+', 'b', 'b-', 'c+', 'c', 'c-', 'd+', 'd', 'f', 'i', 'w')
                    THEN 'Success: Grade updated to ' || grade
                ELSE 'Error: Invalid grade provided' END AS result
    FROM grade_requests r
)
SELECT request_seq, enrollment_id, grade, result,
       result LIKE 'Success%' AND row_number() OVER latest_first = 1 AS is_final
FROM results
WINDOW latest_first AS (PARTITION BY enrollment_id, result LIKE 'Success%' ORDER BY delivery_no DESC, request_seq DESC)
