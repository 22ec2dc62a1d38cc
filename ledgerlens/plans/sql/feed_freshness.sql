SELECT feed, newest, CAST(epoch_us(TIMESTAMP '2025-01-02 00:00:00') - epoch_us(newest) AS DOUBLE) / 3600000000.0 AS age_hours,
    coalesce((epoch_us(TIMESTAMP '2025-01-02 00:00:00') - epoch_us(newest)) / 3600000000.0 > 48, false) AS is_stale
FROM (
    SELECT 'customer_feed' AS feed, CAST(max(extract_date) AS TIMESTAMP) AS newest FROM customer_feed
    UNION ALL SELECT 'product_enrollment_feed', CAST(max(extract_date) AS TIMESTAMP) FROM product_enrollment_feed
    UNION ALL SELECT 'crm_interaction_feed', max(landed_at) FROM crm_interaction_feed WHERE landed_at <= TIMESTAMP '2025-01-02 00:00:00'
    UNION ALL SELECT 'transaction_history_feed', max(landed_at) FROM transaction_history_feed WHERE landed_at <= TIMESTAMP '2025-01-02 00:00:00'
)
