-- The spread of each course's grades over the scale.
SELECT course_id,
       count(*) FILTER (letter IN ('a', 'a-')) AS a_count,
       count(*) FILTER (letter IN ('b+', 'b', 'b-')) AS b_count,
       count(*) FILTER (letter IN ('c+', 'c', 'c-')) AS c_count,
       count(*) FILTER (letter IN ('d+', 'd')) AS d_count,
       count(*) FILTER (letter = 'f') AS f_count,
       count(*) FILTER (letter = 'i') AS i_count,
       count(*) FILTER (letter = 'w') AS w_count,
       count(*) FILTER (letter IS NULL) AS ungraded,
       count(*) FILTER (letter NOT IN ('a', 'a-', 'b+', 'b', 'b-', 'c+', 'c', 'c-', 'd+', 'd', 'f', 'i', 'w'))
           AS off_scale,
       (a_count + b_count + c_count + d_count) / nullif(a_count + b_count + c_count + d_count + f_count, 0) AS pass_rate
FROM (SELECT DISTINCT *, lower(strip_accents(grade)) AS letter FROM enrollment)
JOIN course_offering USING (offering_id)
WHERE course_id IS NOT NULL
GROUP BY course_id
