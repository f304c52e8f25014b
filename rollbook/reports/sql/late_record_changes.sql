-- Accounts that change records more than 30 days after the semester.
WITH changes AS (
    SELECT changed_by, semester_id, enrollment_id, (action_date::DATE - end_date)::INT AS delay
    FROM enrollment_audit
    JOIN course_offering USING (offering_id)
    JOIN semester USING (semester_id)
    WHERE action_type IN ('UPDATE', 'DELETE') AND changed_by IS NOT NULL AND delay IS NOT NULL
)
SELECT changed_by, semester_id, count(*) AS changes, count(*) FILTER (delay > 30) AS late_changes,
       count(DISTINCT enrollment_id) FILTER (delay > 30) AS late_enrollments, max(delay) AS max_delay_days
FROM changes
GROUP BY ALL
HAVING late_changes > 0
