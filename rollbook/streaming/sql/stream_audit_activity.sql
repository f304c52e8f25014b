-- Daily writes per account.
SELECT action_date::DATE AS action_day, changed_by, count(*) AS records,
       count(*) FILTER (action_type = 'INSERT') AS inserts,
       count(*) FILTER (action_type = 'UPDATE') AS updates,
       count(*) FILTER (action_type = 'DELETE') AS deletes
FROM enrollment_audit
WHERE action_date IS NOT NULL AND changed_by IS NOT NULL
GROUP BY ALL
