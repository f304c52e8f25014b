-- Grades still missing for ended semesters, per teacher.
WITH judged AS (
    SELECT offering_id,
           grade IS NULL AND NOT EXISTS (
               FROM grade_requests r
               WHERE r.enrollment_id = e.enrollment_id
                 AND lower(strip_accents(r.grade)) IN ('a', 'a-', 'b+', 'b', 'b-', 'c+', 'c', 'c-', 'd+', 'd', 'f', 'i', 'w')
           ) AS is_missing
    FROM (SELECT DISTINCT * FROM enrollment) e
)
SELECT faculty_id, semester_id, count(*) AS enrollments, count(*) FILTER (is_missing) AS missing,
       count(DISTINCT offering_id) FILTER (is_missing) AS offerings, (DATE '2025-01-15' - end_date)::INT AS days_overdue
FROM judged
JOIN course_offering USING (offering_id)
JOIN semester USING (semester_id)
WHERE faculty_id IS NOT NULL AND end_date < DATE '2025-01-15'
GROUP BY ALL
HAVING missing > 0
