WITH rows AS (
    SELECT customer_id, extract_date, date_of_birth, signup_date,
        trim(first_name, ' ') AS s1, trim(last_name, ' ') AS s2, lower(trim(email, ' ')) AS s3,
        regexp_replace(nullif(regexp_replace(mobile, '[^0-9+]', '', 'g'), ''), '^\+?63', '0') AS s4,
        lower(trim(gender, ' ')) AS s5,
        CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(trim(date_of_birth, ' '), '%Y-%m-%d') AS DATE) END AS s6,
        CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(trim(signup_date, ' '), '%Y-%m-%d') AS DATE) END AS s7
    FROM customer_feed
), conflicts AS (
    SELECT customer_id, extract_date FROM (
        SELECT DISTINCT customer_id, extract_date, s1, s2, s3, s4, s5, s6, s7 FROM rows)
    GROUP BY ALL HAVING count(*) > 1
)
SELECT customer_id, extract_date, 'bad_date_of_birth' AS reason, date_of_birth, signup_date FROM rows
WHERE trim(date_of_birth, ' ') <> '' AND s6 IS NULL
UNION ALL
SELECT customer_id, extract_date, 'bad_signup_date', date_of_birth, signup_date FROM rows
WHERE trim(signup_date, ' ') <> '' AND s7 IS NULL
UNION ALL
SELECT r.customer_id, r.extract_date, 'conflicting_rows', r.date_of_birth, r.signup_date
FROM rows r JOIN conflicts c USING (customer_id, extract_date)
