-- Scheduled days against recorded days for each offering.
WITH meetings AS (
    SELECT *,
           list_distinct(string_split(split_part(schedule, ' ', 1), '/')) AS days,
           try_cast(schedule[-11:-10] AS INT) * 60 + try_cast(schedule[-8:-7] AS INT) AS starts,
           try_cast(schedule[-5:-4] AS INT) * 60 + try_cast(schedule[-2:] AS INT) AS ends
    FROM course_offering
    WHERE regexp_full_match(
              '/' || schedule,
              '(/(Mon|Tue|Wed|Thu|Fri|Sat|Sun))+ ([01]\d|2[0-3]):[0-5]\d-([01]\d|2[0-3]):[0-5]\d')
      AND ends > starts
), terms AS (
    SELECT * FROM meetings JOIN semester USING (semester_id) WHERE end_date > start_date
), scheduled AS (
    SELECT offering_id, class_day, true AS is_scheduled
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS class_day FROM terms)
    WHERE list_contains(days, strftime(class_day, '%a'))
), recorded AS (
    SELECT DISTINCT offering_id, attendance_date AS class_day, true AS is_recorded
    FROM attendance JOIN enrollment USING (enrollment_id)
    WHERE attendance_date IS NOT NULL
)
SELECT offering_id,
       count(is_scheduled) AS scheduled_days,
       count(*) FILTER (is_scheduled AND is_recorded) AS covered_days,
       count(*) FILTER (is_scheduled IS NULL AND class_day BETWEEN start_date AND end_date) AS off_schedule_days,
       count(*) FILTER (class_day NOT BETWEEN start_date AND end_date) AS outside_days,
       min(class_day) FILTER (is_recorded IS NULL) AS first_missed
FROM terms
LEFT JOIN (FROM scheduled FULL JOIN recorded USING (offering_id, class_day)) USING (offering_id)
GROUP BY offering_id
