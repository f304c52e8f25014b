-- Credits and grade-point averages per student and semester.
WITH points(letter, tenths) AS (
    VALUES ('a', 40), ('a-', 37), ('b+', 33), ('b', 30), ('b-', 27), ('c+', 23), ('c', 20), ('c-', 17),
           ('d+', 13), ('d', 10), ('f', 0)
)
SELECT student_id, semester_id, sum(credits)::BIGINT AS credits_attempted,
       coalesce(sum(credits) FILTER (letter <> 'f'), 0)::BIGINT AS credits_earned,
       sum(tenths / 10 * credits) / sum(credits) AS term_gpa,
       sum(sum(tenths / 10 * credits)) OVER so_far / sum(sum(credits)) OVER so_far AS cumulative_gpa
FROM (SELECT DISTINCT * FROM enrollment) e
JOIN points ON letter = lower(strip_accents(grade))
JOIN course_offering USING (offering_id)
JOIN course USING (course_id)
JOIN semester USING (semester_id)
WHERE student_id IS NOT NULL AND credits > 0 AND start_date IS NOT NULL
GROUP BY student_id, semester_id, start_date
WINDOW so_far AS (PARTITION BY student_id ORDER BY start_date, semester_id)
