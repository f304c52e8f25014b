-- All and active enrollments of every offered course.
SELECT course_id, course_title, count(DISTINCT enrollment_id) AS enrollment_count,
       count(DISTINCT enrollment_id) FILTER (lower(strip_accents(status)) = 'active') AS active_count
FROM course
JOIN course_offering USING (course_id)
LEFT JOIN enrollment USING (offering_id)
GROUP BY ALL
