SELECT a.customer_id, b.valid_from AS changed_at, x.column_name, x.old_value, x.new_value
FROM dim_customer a
JOIN dim_customer b ON a.customer_id = b.customer_id AND a.valid_to = b.valid_from
CROSS JOIN LATERAL (VALUES
    ('first_name', a.first_name, b.first_name),
    ('last_name', a.last_name, b.last_name),
    ('email', a.email, b.email),
    ('mobile', a.mobile, b.mobile),
    ('gender', a.gender, b.gender),
    ('date_of_birth', CAST(a.date_of_birth AS VARCHAR), CAST(b.date_of_birth AS VARCHAR)),
    ('signup_date', CAST(a.signup_date AS VARCHAR), CAST(b.signup_date AS VARCHAR))
) AS x(column_name, old_value, new_value)
WHERE x.old_value IS DISTINCT FROM x.new_value
