SELECT d.year, d.month, count(*) AS txn_count,
    CAST(round(sum(CAST(t.transaction_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_amount,
    coalesce(CAST(round(sum(CASE WHEN t.transaction_amount > 0 THEN CAST(t.transaction_amount AS DECIMAL(18, 2)) END), 2) AS DOUBLE), 0.0) AS credits,
    coalesce(CAST(round(sum(CASE WHEN t.transaction_amount < 0 THEN CAST(t.transaction_amount AS DECIMAL(18, 2)) END), 2) AS DOUBLE), 0.0) AS debits,
    count(DISTINCT t.customer_id) AS customers
FROM fact_transactions t JOIN dim_date d ON d.date_pk = t.transaction_date_pk
GROUP BY d.year, d.month
