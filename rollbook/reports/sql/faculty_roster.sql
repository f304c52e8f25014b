-- The ids and names of teachers.
SELECT faculty_id, first_name, last_name FROM faculty
