-- Rooms and teachers booked for two offerings at the same time.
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
), bookings AS (
    SELECT *, 'room' AS kind, classroom AS resource FROM meetings
    UNION ALL
    SELECT *, 'teacher', faculty_id FROM meetings
)
SELECT kind, a.offering_id AS offering_a, b.offering_id AS offering_b, resource, semester_id,
       (len(list_intersect(a.days, b.days)) * (least(a.ends, b.ends) - greatest(a.starts, b.starts)))::INT
           AS overlap_minutes
FROM bookings a
JOIN bookings b USING (kind, resource, semester_id)
WHERE a.offering_id < b.offering_id AND overlap_minutes > 0
