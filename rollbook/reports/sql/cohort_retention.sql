-- The share of each intake that is enrolled in later years.
WITH cohorts AS (
    SELECT student_id, year(min(enrollment_date))::INT AS cohort_year FROM student WHERE student_id IS NOT NULL GROUP BY ALL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size FROM cohorts
)
SELECT cohort_year, (year(start_date) - cohort_year)::INT AS years_since, count(DISTINCT student_id) AS students,
       cohort_size, students / cohort_size AS retention
FROM sized
JOIN enrollment USING (student_id)
JOIN course_offering USING (offering_id)
JOIN semester USING (semester_id)
WHERE years_since >= 0
GROUP BY cohort_year, years_since, cohort_size
