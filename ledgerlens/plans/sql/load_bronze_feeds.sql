SELECT 'customer_feed' AS feed, count(*) AS rows_loaded FROM customer_feed
UNION ALL SELECT 'product_enrollment_feed', count(*) FROM product_enrollment_feed
UNION ALL SELECT 'crm_interaction_feed', count(*) FROM crm_interaction_feed
UNION ALL SELECT 'transaction_history_feed', count(*) FROM transaction_history_feed
