-- Fresh, gapless ids for all marks.
SELECT *, max(attendance_id) OVER ()
          + row_number() OVER (ORDER BY enrollment_id NULLS FIRST, attendance_date NULLS FIRST, attendance_id) AS new_id
FROM (SELECT DISTINCT attendance_id, enrollment_id, attendance_date FROM attendance)
