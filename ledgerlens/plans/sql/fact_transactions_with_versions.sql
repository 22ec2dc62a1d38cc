SELECT t.transaction_pk, t.transaction_id, t.customer_id, t.product_id, t.transaction_ts,
    c.valid_from AS customer_valid_from, p.enrollment_pk AS product_enrollment_pk
FROM fact_transactions t
LEFT JOIN dim_customer c ON c.customer_id = t.customer_id AND c.valid_from <= t.transaction_ts
     AND (c.valid_to IS NULL OR t.transaction_ts < c.valid_to)
LEFT JOIN dim_product p ON p.product_id = t.product_id AND p.valid_from <= t.transaction_ts
     AND (p.valid_to IS NULL OR t.transaction_ts < p.valid_to)
