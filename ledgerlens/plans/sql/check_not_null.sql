SELECT * FROM (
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
)
