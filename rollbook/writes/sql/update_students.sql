-- Every student row after its contact changes, applied one at a time.
WITH RECURSIVE updates AS (
    SELECT row_key, row_number() OVER (PARTITION BY row_key ORDER BY request_seq) AS step,
           list_filter(assignments, lambda a: a.column_name = 'email')[-1] AS new_email,
           list_filter(assignments, lambda a: a.column_name = 'phone')[-1] AS new_phone,
           list_filter(assignments, lambda a: a.column_name = 'address')[-1] AS new_address
    FROM change_requests WHERE table_name = 'student' AND action_type = 'UPDATE'
      AND coalesce(new_email, new_phone, new_address) IS NOT NULL
), versions AS (
    SELECT student_id, email, phone, address, 0::BIGINT AS applied, 0::BIGINT AS refused FROM student
    UNION ALL
    SELECT student_id,
           if(passes AND new_email IS NOT NULL, new_email.raw_value, email),
           if(passes AND new_phone IS NOT NULL, new_phone.raw_value, phone),
           if(passes AND new_address IS NOT NULL, new_address.raw_value, address),
           applied + passes::INT, refused + (NOT passes)::INT
    FROM (SELECT *, coalesce(if(new_email IS NULL, email, new_email.raw_value) LIKE '%@%.%', false) AS passes
          FROM versions JOIN updates ON row_key = student_id AND step = applied + refused + 1)
)
SELECT * FROM versions
WHERE applied + refused = (SELECT count(*) FROM updates WHERE row_key = student_id)
