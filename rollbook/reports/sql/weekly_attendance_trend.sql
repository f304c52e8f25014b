-- Attendance per department and week, with a four-week rate.
WITH marks AS (
    SELECT enrollment_id, attendance_date, attendance_id, lower(strip_accents(status)) AS mark
    FROM attendance
    WHERE enrollment_id IS NOT NULL AND attendance_date IS NOT NULL
      AND lower(strip_accents(status)) IN ('present', 'absent', 'late')
    QUALIFY row_number() OVER (PARTITION BY enrollment_id, attendance_date ORDER BY attendance_id DESC) = 1
), weeks AS (
    SELECT dept_id, date_trunc('week', attendance_date)::DATE AS week_start, count(*) AS marks,
           count(*) FILTER (mark <> 'absent') AS attended
    FROM marks
    JOIN (SELECT DISTINCT * FROM enrollment) e USING (enrollment_id)
    JOIN course_offering USING (offering_id)
    JOIN course USING (course_id)
    WHERE dept_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, attended / marks AS rate, sum(attended) OVER recent / sum(marks) OVER recent AS rate_4_weeks
FROM weeks
WINDOW recent AS (PARTITION BY dept_id ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)
