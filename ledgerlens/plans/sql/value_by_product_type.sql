SELECT CASE WHEN p.product_id IS NULL THEN 'no current product' ELSE lower(trim(p.product_type, ' ')) END AS product_type,
    count(*) AS txn_count,
    CAST(round(sum(CAST(t.transaction_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_amount,
    count(DISTINCT t.customer_id) AS customers
FROM fact_transactions t LEFT JOIN dim_product p ON p.product_id = t.product_id AND p.is_current
GROUP BY ALL
