-- Offerings and credits per teacher and semester.
SELECT faculty_id, first_name || ' ' || last_name AS faculty_name, semester_id,
       count(*) AS courses_taught, sum(credits)::BIGINT AS total_credits
FROM course_offering
JOIN faculty USING (faculty_id)
JOIN course USING (course_id)
GROUP BY ALL
ORDER BY semester_id NULLS FIRST, total_credits DESC NULLS LAST, faculty_id
