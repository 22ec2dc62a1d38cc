SELECT 'stage_customer' AS relation, CAST(customer_id AS VARCHAR) || '|' || strftime(extract_date, '%Y-%m-%d') AS key_value, count(*) AS occurrences
FROM stage_customer WHERE customer_id IS NOT NULL AND extract_date IS NOT NULL GROUP BY customer_id, extract_date HAVING count(*) > 1
UNION ALL
SELECT 'stage_product_enrollments', enrollment_pk || '|' || strftime(extract_date, '%Y-%m-%d'), count(*)
FROM stage_product_enrollments WHERE enrollment_pk IS NOT NULL AND extract_date IS NOT NULL GROUP BY enrollment_pk, extract_date HAVING count(*) > 1
UNION ALL
SELECT 'stage_transaction_history', transaction_pk, count(*) FROM stage_transaction_history
WHERE transaction_pk IS NOT NULL GROUP BY transaction_pk HAVING count(*) > 1
UNION ALL
SELECT 'stage_crm_interactions', interaction_pk, count(*) FROM stage_crm_interactions
WHERE interaction_pk IS NOT NULL GROUP BY interaction_pk HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer', CAST(customer_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S'), count(*)
FROM dim_customer WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL GROUP BY customer_id, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', enrollment_pk || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S'), count(*)
FROM dim_product WHERE enrollment_pk IS NOT NULL AND valid_from IS NOT NULL GROUP BY enrollment_pk, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'fact_transactions', transaction_pk, count(*) FROM fact_transactions
WHERE transaction_pk IS NOT NULL GROUP BY transaction_pk HAVING count(*) > 1
