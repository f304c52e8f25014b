-- The attendance of every enrollment.
WITH marks AS (
    SELECT enrollment_id, attendance_date, attendance_id, lower(strip_accents(status)) AS mark
    FROM attendance
    WHERE enrollment_id IS NOT NULL AND attendance_date IS NOT NULL
      AND lower(strip_accents(status)) IN ('present', 'absent', 'late')
    QUALIFY row_number() OVER (PARTITION BY enrollment_id, attendance_date ORDER BY attendance_id DESC) = 1
)
SELECT enrollment_id, student_id, offering_id,
       count(*) FILTER (mark = 'present') AS days_present,
       count(*) FILTER (mark = 'late') AS days_late,
       count(*) FILTER (mark = 'absent') AS days_absent,
       avg((mark <> 'absent')::INT) AS attendance_rate
FROM (SELECT DISTINCT * FROM enrollment) e
LEFT JOIN marks USING (enrollment_id)
GROUP BY ALL
