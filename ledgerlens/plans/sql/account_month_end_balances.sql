WITH candidates AS (
    SELECT * FROM transaction_history_feed
    WHERE upper(trim(status, ' ')) = 'SUCCESS' AND product_id IS NOT NULL AND closing_balance IS NOT NULL
), month_ends AS (
    SELECT last_day(m::DATE) AS month_end FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT month_end, product_id, closing_balance, transaction_date AS balance_ts
FROM month_ends JOIN candidates ON CAST(transaction_date AS DATE) <= month_end
QUALIFY row_number() OVER (
    PARTITION BY month_end, product_id
    ORDER BY transaction_date DESC, transaction_id DESC NULLS LAST, landed_at NULLS LAST, closing_balance DESC
) = 1
