SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
    CAST(date_trunc('month', d.date) AS DATE) AS activity_month,
    CAST(datediff('month', date_trunc('month', c.signup_date), date_trunc('month', d.date)) AS INTEGER) AS months_since_signup,
    count(DISTINCT c.customer_id) AS active_customers
FROM dim_customer c
JOIN fact_transactions t ON t.customer_id = c.customer_id
JOIN dim_date d ON d.date_pk = t.transaction_date_pk
WHERE c.is_current AND c.signup_date IS NOT NULL AND t.transaction_amount <> 0
GROUP BY ALL
