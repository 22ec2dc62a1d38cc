SELECT product_id, transaction_id, transaction_ts,
    CAST(prev + CAST(transaction_amount AS DECIMAL(18, 2)) AS DOUBLE) AS expected_balance, closing_balance
FROM (
    SELECT *, CAST(lag(closing_balance) OVER (PARTITION BY product_id ORDER BY transaction_ts, transaction_id) AS DECIMAL(18, 2)) AS prev
    FROM distinct_transactions
    WHERE upper(trim(status, ' ')) = 'SUCCESS' AND product_id IS NOT NULL AND closing_balance IS NOT NULL
)
WHERE prev IS NOT NULL AND prev + CAST(transaction_amount AS DECIMAL(18, 2)) <> CAST(closing_balance AS DECIMAL(18, 2))
