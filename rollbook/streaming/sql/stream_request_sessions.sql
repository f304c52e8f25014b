-- Each student's visits, split by pauses of more than 30 minutes.
WITH paused AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY student_id ORDER BY requested_at)
                             + INTERVAL 30 MINUTES AS follows_pause
    FROM enroll_requests
    WHERE student_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY student_id ORDER BY requested_at) AS visit FROM paused
)
SELECT student_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests,
       count(DISTINCT offering_id) AS offerings
FROM numbered
GROUP BY student_id, visit
