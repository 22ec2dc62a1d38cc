SELECT check_name, relation, column_name, CAST(violations AS BIGINT) AS violations,
    violations = 0 AS passed, blocking
FROM (
    SELECT 'check_not_null' AS check_name, relation, column_name, null_rows AS violations, false AS blocking
    FROM (SELECT * FROM (
    SELECT 'stage_customer' AS relation, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM stage_customer
    UNION ALL SELECT 'stage_crm_interactions', 'interaction_pk', count(*) FILTER (WHERE interaction_pk IS NULL) FROM stage_crm_interactions
    UNION ALL SELECT 'stage_crm_interactions', 'interaction_id', count(*) FILTER (WHERE interaction_id IS NULL) FROM stage_crm_interactions
    UNION ALL SELECT 'stage_crm_interactions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stage_crm_interactions
    UNION ALL SELECT 'stage_crm_interactions', 'interaction_date', count(*) FILTER (WHERE interaction_date IS NULL) FROM stage_crm_interactions
    UNION ALL SELECT 'stage_product_enrollments', 'enrollment_pk', count(*) FILTER (WHERE enrollment_pk IS NULL) FROM stage_product_enrollments
    UNION ALL SELECT 'stage_product_enrollments', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stage_product_enrollments
    UNION ALL SELECT 'stage_product_enrollments', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stage_product_enrollments
    UNION ALL SELECT 'stage_product_enrollments', 'enrollment_date', count(*) FILTER (WHERE enrollment_date IS NULL) FROM stage_product_enrollments
    UNION ALL SELECT 'stage_transaction_history', 'transaction_pk', count(*) FILTER (WHERE transaction_pk IS NULL) FROM stage_transaction_history
    UNION ALL SELECT 'stage_transaction_history', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM stage_transaction_history
    UNION ALL SELECT 'stage_transaction_history', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stage_transaction_history
    UNION ALL SELECT 'stage_transaction_history', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stage_transaction_history
    UNION ALL SELECT 'stage_transaction_history', 'transaction_ts', count(*) FILTER (WHERE transaction_ts IS NULL) FROM stage_transaction_history
    UNION ALL SELECT 'fact_transactions', 'transaction_date_pk', count(*) FILTER (WHERE transaction_date_pk IS NULL) FROM fact_transactions
    UNION ALL SELECT 'fact_transactions', 'transaction_time_pk', count(*) FILTER (WHERE transaction_time_pk IS NULL) FROM fact_transactions
    UNION ALL SELECT 'fact_transactions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_transactions
    UNION ALL SELECT 'fact_transactions', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_transactions
    UNION ALL SELECT 'fact_interactions', 'interaction_date_pk', count(*) FILTER (WHERE interaction_date_pk IS NULL) FROM fact_interactions
    UNION ALL SELECT 'fact_interactions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_interactions
)) AS nn
    UNION ALL
    SELECT 'check_unique_keys', r.relation, '', coalesce(u.v, 0),
        r.relation IN ('dim_customer', 'dim_product', 'fact_transactions')
    FROM (VALUES ('stage_customer'), ('stage_product_enrollments'), ('stage_transaction_history'),
                 ('stage_crm_interactions'), ('dim_customer'), ('dim_product'), ('fact_transactions')) AS r(relation)
    LEFT JOIN (SELECT relation, sum(occurrences) AS v FROM (SELECT 'stage_customer' AS relation, CAST(customer_id AS VARCHAR) || '|' || strftime(extract_date, '%Y-%m-%d') AS key_value, count(*) AS occurrences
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
WHERE transaction_pk IS NOT NULL GROUP BY transaction_pk HAVING count(*) > 1) AS uk GROUP BY relation) u USING (relation)
    UNION ALL
    SELECT 'check_accepted_values', r.relation, r.column_name, coalesce(a.v, 0), false
    FROM (VALUES ('stage_customer', 'gender'), ('stage_crm_interactions', 'interaction_type'),
                 ('dim_interactions', 'interaction_type')) AS r(relation, column_name)
    LEFT JOIN (SELECT relation, column_name, sum(occurrences) AS v FROM (SELECT 'stage_customer' AS relation, 'gender' AS column_name, gender AS value, count(*) AS occurrences
FROM stage_customer WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female') GROUP BY gender
UNION ALL
SELECT 'stage_crm_interactions', 'interaction_type', interaction_type, count(*)
FROM stage_crm_interactions WHERE interaction_type IS NOT NULL AND interaction_type NOT IN ('call', 'email', 'chat') GROUP BY interaction_type
UNION ALL
SELECT 'dim_interactions', 'interaction_type', interaction_type, count(*)
FROM dim_interactions WHERE interaction_type IS NOT NULL AND interaction_type NOT IN ('call', 'email', 'chat') GROUP BY interaction_type) AS av GROUP BY ALL) a
      USING (relation, column_name)
    UNION ALL
    SELECT 'check_fact_relationships', r.relation, r.column_name, coalesce(f.v, 0), false
    FROM (VALUES ('fact_transactions', 'customer_id'), ('fact_transactions', 'product_id'),
                 ('fact_transactions', 'transaction_date_pk'), ('fact_transactions', 'transaction_time_pk'),
                 ('fact_interactions', 'customer_id'), ('fact_interactions', 'interaction_date_pk'),
                 ('fact_product_enrollments', 'customer_id'),
                 ('fact_product_enrollments', 'product_enrollment_pk')) AS r(relation, column_name)
    LEFT JOIN (SELECT relation, column_name, sum(child_rows) AS v FROM (SELECT 'fact_transactions' AS relation, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS child_rows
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
FROM fact_product_enrollments WHERE product_enrollment_pk IS NOT NULL AND product_enrollment_pk NOT IN (SELECT enrollment_pk FROM dim_product WHERE enrollment_pk IS NOT NULL) GROUP BY product_enrollment_pk) AS fr GROUP BY ALL) f
      USING (relation, column_name)
    UNION ALL
    SELECT 'check_mobile_format', 'stage_customer', 'mobile', count(*), false FROM (SELECT customer_id, extract_date, mobile FROM stage_customer WHERE mobile IS NOT NULL AND NOT starts_with(mobile, '0')) AS m
    UNION ALL
    SELECT 'check_no_future_dates', 'stage_transaction_history', 'transaction_date', count(*), false
    FROM stage_transaction_history WHERE transaction_date > DATE '2024-12-31'
    UNION ALL
    SELECT 'check_no_future_dates', 'stage_crm_interactions', 'interaction_date', count(*), false
    FROM stage_crm_interactions WHERE interaction_date > DATE '2024-12-31'
    UNION ALL
    SELECT 'check_shared_product_ids', 'dim_product', 'product_id', count(*), false FROM (SELECT product_id, count(*) AS current_versions, array_to_string(list_sort(list(enrollment_pk)), ',') AS enrollment_pks
FROM dim_product WHERE is_current GROUP BY product_id HAVING count(*) > 1) AS sp
)
