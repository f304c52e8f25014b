-- The rules that each student row breaks.
WITH judged AS (
    SELECT student_id, email, [
        CASE WHEN email NOT LIKE '%@%.%' THEN 'email_format' END,
        CASE WHEN dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM department) THEN 'foreign_key' END,
        CASE WHEN length(student_id) > 10 OR length(first_name) > 50 OR length(last_name) > 50 OR length(dept_id) > 5
            OR length(email) > 100 OR length(phone) > 15 OR strlen(address) > 65535 THEN 'length' END,
        CASE WHEN first_name IS NULL OR last_name IS NULL OR dept_id IS NULL OR email IS NULL THEN 'not_null' END,
        CASE WHEN student_id IS NULL OR count(*) OVER (PARTITION BY student_id) > 1 THEN 'primary_key' END,
        CASE WHEN count(email) OVER (PARTITION BY lower(strip_accents(email))) > 1 THEN 'unique' END
    ] AS labels
    FROM student
)
SELECT student_id, email, list_count(labels) = 0 AS accepted, list_filter(labels, lambda l: l IS NOT NULL) AS broken
FROM judged
