SELECT 'fact_transactions' AS relation, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS child_rows
FROM fact_transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'fact_transactions', 'product_id', CAST(product_id AS VARCHAR), count(*)
FROM fact_transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'fact_transactions', 'transaction_date_pk', CAST(transaction_date_pk AS VARCHAR), count(*)
FROM fact_transactions WHERE transaction_date_pk IS NOT NULL AND transaction_date_pk NOT IN (SELECT date_pk FROM dim_date) GROUP BY transaction_date_pk
UNION ALL
SELECT 'fact_transactions', 'transaction_time_pk', transaction_time_pk, count(*)
FROM fact_transactions WHERE transaction_time_pk IS NOT NULL AND transaction_time_pk NOT IN (SELECT time_pk FROM dim_time) GROUP BY transaction_time_pk
UNION ALL
SELECT 'fact_interactions', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM fact_interactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'fact_interactions', 'interaction_date_pk', CAST(interaction_date_pk AS VARCHAR), count(*)
FROM fact_interactions WHERE interaction_date_pk IS NOT NULL AND interaction_date_pk NOT IN (SELECT date_pk FROM dim_date) GROUP BY interaction_date_pk
UNION ALL
SELECT 'fact_product_enrollments', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM fact_product_enrollments WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'fact_product_enrollments', 'product_enrollment_pk', product_enrollment_pk, count(*)
FROM fact_product_enrollments WHERE product_enrollment_pk IS NOT NULL AND product_enrollment_pk NOT IN (SELECT enrollment_pk FROM dim_product WHERE enrollment_pk IS NOT NULL) GROUP BY product_enrollment_pk
