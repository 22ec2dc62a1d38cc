SELECT 'bronze' AS layer, 'customer_feed' AS table_name, count(*) AS row_count FROM customer_feed
UNION ALL SELECT 'bronze' AS layer, 'product_enrollment_feed' AS table_name, count(*) AS row_count FROM product_enrollment_feed
UNION ALL SELECT 'bronze' AS layer, 'crm_interaction_feed' AS table_name, count(*) AS row_count FROM crm_interaction_feed
UNION ALL SELECT 'bronze' AS layer, 'transaction_history_feed' AS table_name, count(*) AS row_count FROM transaction_history_feed
UNION ALL SELECT 'staging' AS layer, 'stage_customer' AS table_name, count(*) AS row_count FROM stage_customer
UNION ALL SELECT 'staging' AS layer, 'stage_crm_interactions' AS table_name, count(*) AS row_count FROM stage_crm_interactions
UNION ALL SELECT 'staging' AS layer, 'stage_product_enrollments' AS table_name, count(*) AS row_count FROM stage_product_enrollments
UNION ALL SELECT 'staging' AS layer, 'stage_transaction_history' AS table_name, count(*) AS row_count FROM stage_transaction_history
UNION ALL SELECT 'silver' AS layer, 'snapshot_customer_history' AS table_name, count(*) AS row_count FROM customer_history
UNION ALL SELECT 'silver' AS layer, 'snapshot_enrollment_history' AS table_name, count(*) AS row_count FROM enrollment_history
UNION ALL SELECT 'silver' AS layer, 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'silver' AS layer, 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'silver' AS layer, 'dim_interactions' AS table_name, count(*) AS row_count FROM dim_interactions
UNION ALL SELECT 'silver' AS layer, 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'silver' AS layer, 'dim_time' AS table_name, count(*) AS row_count FROM dim_time
UNION ALL SELECT 'silver' AS layer, 'fact_transactions' AS table_name, count(*) AS row_count FROM fact_transactions
UNION ALL SELECT 'silver' AS layer, 'fact_interactions' AS table_name, count(*) AS row_count FROM fact_interactions
UNION ALL SELECT 'silver' AS layer, 'fact_product_enrollments' AS table_name, count(*) AS row_count FROM fact_product_enrollments
UNION ALL SELECT 'gold', 'customer_360', count(*) FROM profiles WHERE is_active90
