WITH ended AS (
    SELECT semester_id FROM semester WHERE end_date < DATE '2023-01-01'
), counted AS (
    SELECT semester_id,
        count(DISTINCT offering_id) AS course_offering,
        count(DISTINCT enrollment_id) AS enrollment,
        count(DISTINCT attendance_id) AS attendance
    FROM ended
    LEFT JOIN course_offering USING (semester_id)
    LEFT JOIN enrollment USING (offering_id)
    LEFT JOIN attendance USING (enrollment_id)
    GROUP BY semester_id
)
UNPIVOT counted ON course_offering, enrollment, attendance INTO NAME table_name VALUE records
