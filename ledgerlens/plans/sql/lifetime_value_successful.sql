SELECT customer_id, count(*) AS successful_txn_count,
    CAST(round(sum(CAST(transaction_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_txn_value_lifetime
FROM distinct_transactions
WHERE upper(trim(status, ' ')) = 'SUCCESS' AND customer_id IS NOT NULL
GROUP BY customer_id
