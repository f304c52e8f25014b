-- Students who took a course in several semesters.
SELECT student_id, course_id, count(DISTINCT semester_id) AS attempts,
       first(semester_id ORDER BY start_date, enrollment_id) AS first_semester_id,
       first(grade ORDER BY start_date, enrollment_id) AS first_grade,
       last(semester_id ORDER BY start_date, enrollment_id) AS last_semester_id,
       last(grade ORDER BY start_date, enrollment_id) AS last_grade
FROM enrollment
JOIN course_offering USING (offering_id)
JOIN semester USING (semester_id)
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY ALL
HAVING attempts >= 2
