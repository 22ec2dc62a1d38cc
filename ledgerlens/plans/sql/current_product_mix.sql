SELECT lower(trim(product_type, ' ')) AS product_type, count(*) AS enrollments,
    count(DISTINCT customer_id) AS holders,
    CAST(coalesce(sum(CAST(credit_limit AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_limit,
    count(*) FILTER (WHERE credit_limit IS NULL) AS limit_missing
FROM enrollment_history WHERE valid_to IS NULL GROUP BY ALL
