SELECT transaction_id, source_file, transaction_date, landed_at,
    CAST(datediff('day', CAST(transaction_date AS DATE), CAST(landed_at AS DATE)) - 1 AS INTEGER) AS days_late
FROM transaction_history_feed
WHERE datediff('day', CAST(transaction_date AS DATE), CAST(landed_at AS DATE)) - 1 >= 1
