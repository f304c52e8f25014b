-- Pairs of courses that at least three students took both of.
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS takers
    FROM (SELECT DISTINCT student_id, course_id FROM enrollment JOIN course_offering USING (offering_id))
    WHERE student_id IS NOT NULL
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS students_both,
       count(*) / (a.takers + b.takers - count(*)) AS jaccard
FROM taken a
JOIN taken b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.takers, b.takers
HAVING count(*) >= 3
