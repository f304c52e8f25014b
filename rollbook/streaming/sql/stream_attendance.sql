-- The current mark of every enrollment and day.
WITH marks AS (
    SELECT enrollment_id, attendance_date, attendance_id, lower(strip_accents(status)) AS mark
    FROM attendance
    WHERE enrollment_id IS NOT NULL AND attendance_date IS NOT NULL
      AND lower(strip_accents(status)) IN ('present', 'absent', 'late')
    QUALIFY row_number() OVER (PARTITION BY enrollment_id, attendance_date ORDER BY attendance_id DESC) = 1
)
SELECT enrollment_id, attendance_date, attendance_id, upper(mark[1]) || mark[2:] AS status
FROM marks
SEMI JOIN enrollment USING (enrollment_id)
