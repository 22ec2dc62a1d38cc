SELECT customer_id, is_active90, txn_count_90d, txn_amount_90d, total_txn_value_lifetime,
    TIMESTAMP '2025-01-01 06:00:00' AS built_at
FROM profiles WHERE is_active90
