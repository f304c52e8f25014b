-- Runs of three or more absences.
WITH marks AS (
    SELECT enrollment_id, attendance_date, attendance_id, lower(strip_accents(status)) AS mark
    FROM attendance
    WHERE enrollment_id IS NOT NULL AND attendance_date IS NOT NULL
      AND lower(strip_accents(status)) IN ('present', 'absent', 'late')
    QUALIFY row_number() OVER (PARTITION BY enrollment_id, attendance_date ORDER BY attendance_id DESC) = 1
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY enrollment_id ORDER BY attendance_date)
               - row_number() OVER (PARTITION BY enrollment_id, mark ORDER BY attendance_date) AS run,
           max(attendance_date) OVER (PARTITION BY enrollment_id) AS latest
    FROM marks
)
SELECT enrollment_id, min(attendance_date) AS first_date, max(attendance_date) AS last_date, count(*) AS absences,
       last_date = latest AS ongoing
FROM runs
WHERE mark = 'absent'
GROUP BY enrollment_id, run, latest
HAVING absences >= 3
