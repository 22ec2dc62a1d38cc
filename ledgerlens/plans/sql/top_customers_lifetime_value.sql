SELECT CAST(row_number() OVER (ORDER BY total_txn_value_lifetime DESC, customer_id) AS INTEGER) AS rank,
    customer_id, total_txn_value_lifetime
FROM lifetime
WHERE customer_id IN (SELECT customer_id FROM dim_customer WHERE is_current)
ORDER BY total_txn_value_lifetime DESC, customer_id
LIMIT 100
