-- The seats held in each offering on the days when they changed.
WITH trail AS (
    SELECT * FROM enrollment_audit
    WHERE enrollment_id IS NOT NULL AND action_date IS NOT NULL AND action_type IN ('INSERT', 'UPDATE', 'DELETE')
), stays AS (
    SELECT offering_id, action_date::DATE AS arrives,
           lead(action_date::DATE) OVER (PARTITION BY enrollment_id ORDER BY action_date, audit_id) AS leaves
    FROM trail
    QUALIFY action_type <> 'DELETE' AND offering_id IS NOT NULL
), changes AS (
    SELECT offering_id, arrives AS seat_date, 1 AS change FROM stays
    UNION ALL
    SELECT offering_id, leaves, -1 FROM stays WHERE leaves IS NOT NULL
)
SELECT offering_id, seat_date, sum(change)::BIGINT AS net_change,
       (sum(sum(change)) OVER (PARTITION BY offering_id ORDER BY seat_date))::BIGINT AS seats
FROM changes
GROUP BY offering_id, seat_date
HAVING sum(change) <> 0
