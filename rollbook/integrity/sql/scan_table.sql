-- The rows and nulls of every column of the record tables.
WITH counts(table_name, row_count, names, types, filled) AS (
    SELECT 'department', count(*), (SELECT list(column_name) FROM (DESCRIBE department)),
           (SELECT list(column_type) FROM (DESCRIBE department)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM department))
    FROM department
    UNION ALL
    SELECT 'semester', count(*), (SELECT list(column_name) FROM (DESCRIBE semester)),
           (SELECT list(column_type) FROM (DESCRIBE semester)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM semester))
    FROM semester
    UNION ALL
    SELECT 'faculty', count(*), (SELECT list(column_name) FROM (DESCRIBE faculty)),
           (SELECT list(column_type) FROM (DESCRIBE faculty)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM faculty))
    FROM faculty
    UNION ALL
    SELECT 'student', count(*), (SELECT list(column_name) FROM (DESCRIBE student)),
           (SELECT list(column_type) FROM (DESCRIBE student)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM student))
    FROM student
    UNION ALL
    SELECT 'course', count(*), (SELECT list(column_name) FROM (DESCRIBE course)),
           (SELECT list(column_type) FROM (DESCRIBE course)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM course))
    FROM course
    UNION ALL
    SELECT 'course_offering', count(*), (SELECT list(column_name) FROM (DESCRIBE course_offering)),
           (SELECT list(column_type) FROM (DESCRIBE course_offering)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM course_offering))
    FROM course_offering
    UNION ALL
    SELECT 'enrollment', count(*), (SELECT list(column_name) FROM (DESCRIBE enrollment)),
           (SELECT list(column_type) FROM (DESCRIBE enrollment)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM enrollment))
    FROM enrollment
    UNION ALL
    SELECT 'attendance', count(*), (SELECT list(column_name) FROM (DESCRIBE attendance)),
           (SELECT list(column_type) FROM (DESCRIBE attendance)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM attendance))
    FROM attendance
    UNION ALL
    SELECT 'enrollment_audit', count(*), (SELECT list(column_name) FROM (DESCRIBE enrollment_audit)),
           (SELECT list(column_type) FROM (DESCRIBE enrollment_audit)),
           (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM enrollment_audit))
    FROM enrollment_audit
), profile AS (
    SELECT table_name, row_count, unnest(names) AS column_name, generate_subscripts(names, 1) AS place,
           unnest(types) AS kind, unnest(filled) AS filled_count
    FROM counts
)
SELECT table_name, column_name, place::INT AS position,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(kind) END AS data_type,
       row_count, row_count - filled_count AS null_count
FROM profile
