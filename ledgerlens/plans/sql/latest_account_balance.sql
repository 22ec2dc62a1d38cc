SELECT product_id, transaction_ts AS last_transaction_ts, transaction_id AS last_transaction_id, closing_balance
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY transaction_ts DESC, transaction_id DESC) AS rn
    FROM distinct_transactions
    WHERE upper(trim(status, ' ')) = 'SUCCESS' AND product_id IS NOT NULL AND closing_balance IS NOT NULL
      AND transaction_ts <= TIMESTAMP '2024-12-31 23:59:59.999999'
) WHERE rn = 1
