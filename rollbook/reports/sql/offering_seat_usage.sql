-- Seats taken and free in every offering.
SELECT offering_id, max_capacity, count(DISTINCT enrollment_id) AS seats_taken,
       CASE WHEN max_capacity IS NOT NULL THEN greatest(max_capacity - seats_taken, 0) END AS seats_free,
       CASE WHEN max_capacity IS NULL THEN 'unlimited'
            WHEN seats_taken > 0 AND seats_taken > max_capacity THEN 'overfull'
            WHEN seats_free = 0 THEN 'full'
            ELSE 'open' END AS state
FROM course_offering
LEFT JOIN enrollment USING (offering_id)
GROUP BY offering_id, max_capacity
