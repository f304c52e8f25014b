-- Up to 25 records of each account and action, drawn by digest.
SELECT audit_id, enrollment_id, changed_by, action_type, count(*) OVER stratum AS group_size,
       group_size / least(group_size, 25) AS weight
FROM enrollment_audit
WINDOW stratum AS (PARTITION BY changed_by, action_type)
QUALIFY row_number() OVER (PARTITION BY changed_by, action_type ORDER BY sha256('review:' || audit_id)) <= 25
