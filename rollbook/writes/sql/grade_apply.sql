-- The enrollment table after all grade requests.
WITH latest AS (
    SELECT enrollment_id, arg_max(grade, request_seq) AS new_grade
    FROM grade_requests
    WHERE lower(strip_accents(grade)) IN ('a', 'a-', 'b+', 'b', 'b-', 'c+', 'c', 'c-', 'd+', 'd', 'f', 'i', 'w')
    GROUP BY ALL
)
SELECT DISTINCT enrollment_id, student_id, offering_id, enrollment_date, coalesce(new_grade, grade) AS grade, status
FROM enrollment
LEFT JOIN latest USING (enrollment_id)
