-- The five offered courses with most enrollments.
SELECT course_id, course_title, count(DISTINCT enrollment_id) AS enrollment_count
FROM course
JOIN course_offering USING (course_id)
LEFT JOIN enrollment USING (offering_id)
GROUP BY ALL
ORDER BY enrollment_count DESC, course_id
LIMIT 5
