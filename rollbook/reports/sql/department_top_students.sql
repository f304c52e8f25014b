-- The ten best students of each department.
WITH points(letter, tenths) AS (
    VALUES ('a', 40), ('a-', 37), ('b+', 33), ('b', 30), ('b-', 27), ('c+', 23), ('c', 20), ('c-', 17),
           ('d+', 13), ('d', 10), ('f', 0)
), averages AS (
    SELECT student_id, sum(c.credits)::BIGINT AS credits, sum(tenths::BIGINT * c.credits) / (10 * sum(c.credits)) AS gpa
    FROM (SELECT DISTINCT * FROM enrollment) e
    JOIN points ON letter = lower(strip_accents(grade))
    JOIN course_offering USING (offering_id)
    JOIN course c USING (course_id)
    WHERE c.credits > 0
    GROUP BY student_id
)
SELECT dept_id, (row_number() OVER (PARTITION BY dept_id ORDER BY gpa DESC, credits DESC, student_id))::INT AS position,
       student_id, credits, gpa
FROM averages
JOIN (SELECT student_id, min(dept_id) AS dept_id FROM student GROUP BY ALL) USING (student_id)
WHERE dept_id IS NOT NULL AND credits >= 12
QUALIFY position <= 10
