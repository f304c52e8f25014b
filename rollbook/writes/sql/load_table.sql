-- The submitted courses, each with the first rule that it breaks.
WITH submitted AS (
    SELECT request_seq,
           list_filter(assignments, lambda a: a.column_name = 'course_id')[-1].raw_value AS course_id,
           list_filter(assignments, lambda a: a.column_name = 'course_title')[-1].raw_value AS course_title,
           list_filter(assignments, lambda a: a.column_name = 'dept_id')[-1].raw_value AS dept_id,
           list_filter(assignments, lambda a: a.column_name = 'description')[-1].raw_value AS description,
           list_filter(assignments, lambda a: a.column_name = 'credits')[-1].raw_value AS typed,
           CASE WHEN regexp_full_match(typed, '[+-]?\d+') THEN try_cast(typed AS INT) END AS credits
    FROM change_requests WHERE table_name = 'course' AND action_type = 'INSERT'
)
SELECT request_seq, course_id, course_title, dept_id, credits, description,
       CASE WHEN course_id IS NULL OR course_title IS NULL OR dept_id IS NULL OR typed IS NULL THEN 'not_null'
            WHEN length(course_id) > 10 OR length(course_title) > 100 OR length(dept_id) > 5
                OR strlen(description) > 65535 THEN 'length'
            WHEN credits IS NULL THEN 'type'
            WHEN credits <= 0 THEN 'credits_positive'
            WHEN count(*) OVER (PARTITION BY course_id) > 1 OR course_id IN (SELECT course_id FROM course)
                THEN 'primary_key'
            WHEN dept_id NOT IN (SELECT dept_id FROM department) THEN 'foreign_key'
       END AS error
FROM submitted
