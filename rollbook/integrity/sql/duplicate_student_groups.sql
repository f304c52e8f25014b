-- Student ids connected by shared emails, or shared names and birth dates.
WITH RECURSIVE people AS (
    SELECT student_id, dob, CASE WHEN email LIKE '%@%.%' THEN lower(strip_accents(email)) END AS email,
           lower(strip_accents(first_name)) AS first_name, lower(strip_accents(last_name)) AS last_name
    FROM student
    WHERE student_id IS NOT NULL
), matches(student_id, smallest_id) AS (
    SELECT student_id, min(student_id) OVER (PARTITION BY email) FROM people WHERE email IS NOT NULL
    UNION
    SELECT student_id, min(student_id) OVER (PARTITION BY first_name, last_name, dob)
    FROM people WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL
), links(one, other) AS (
    FROM matches UNION SELECT smallest_id, student_id FROM matches
), reached(student_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING one <= min(other)
    UNION
    SELECT links.other, origin FROM reached JOIN links ON reached.student_id = links.one WHERE origin < links.other
)
SELECT student_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY student_id
QUALIFY group_size > 1
