SELECT transaction_id, count(*) AS deliveries, count(DISTINCT source_file) AS distinct_files,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    count(DISTINCT (customer_id, product_id, transaction_amount, closing_balance, transaction_date, status)) > 1 AS conflicting
FROM transaction_history_feed
GROUP BY transaction_id HAVING count(*) > 1
