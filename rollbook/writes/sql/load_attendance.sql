-- The id and status of each accepted mark, and the error of each refused one.
WITH submitted AS (
    SELECT request_seq,
           list_filter(assignments, lambda a: a.column_name = 'enrollment_id')[-1].raw_value AS enrollment_id,
           lower(strip_accents(list_filter(assignments, lambda a: a.column_name = 'status')[-1].raw_value)) AS mark,
           list_filter(assignments, lambda a: a.column_name = 'attendance_date')[-1].raw_value AS typed,
           CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') AND typed >= '0001'
                THEN try_cast(typed AS DATE) END AS attendance_date
    FROM change_requests WHERE table_name = 'attendance' AND action_type = 'INSERT'
), judged AS (
    SELECT request_seq, mark,
           CASE WHEN enrollment_id IS NULL OR typed IS NULL OR mark IS NULL THEN 'not_null'
                WHEN attendance_date IS NULL THEN 'type'
                WHEN mark NOT IN ('present', 'absent', 'late') THEN 'status'
                WHEN enrollment_id NOT IN (SELECT enrollment_id FROM enrollment) THEN 'foreign_key'
                WHEN count(*) OVER (PARTITION BY enrollment_id, attendance_date) > 1 OR EXISTS (
                    FROM attendance a WHERE a.enrollment_id = r.enrollment_id AND a.attendance_date = r.attendance_date
                ) THEN 'unique'
           END AS error
    FROM submitted r
)
SELECT request_seq,
       CASE WHEN error IS NULL THEN (SELECT coalesce(max(attendance_id), 0) FROM attendance)
           + row_number() OVER (PARTITION BY error ORDER BY request_seq) END AS attendance_id,
       CASE WHEN error IS NULL THEN upper(mark[1]) || mark[2:] END AS status,
       error
FROM judged
