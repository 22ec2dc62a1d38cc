WITH counted AS (
    SELECT transaction_pk, product_id, date_trunc('second', transaction_ts) AS transaction_ts, transaction_amount,
        abs(CAST(transaction_amount AS DECIMAL(18, 2))) AS size
    FROM stage_tx_arrival
    QUALIFY row_number() OVER (
        PARTITION BY transaction_pk ORDER BY landed_at, source_file, transaction_amount, product_id NULLS LAST) = 1
), past AS (
    SELECT *, count(*) OVER recent AS past_count, sum(size) OVER recent AS past_sum
    FROM counted WHERE product_id IS NOT NULL AND transaction_amount <> 0
    WINDOW recent AS (PARTITION BY product_id ORDER BY transaction_ts
        RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING)
)
SELECT transaction_pk, product_id, transaction_ts, transaction_amount, past_count,
    CAST(past_sum AS DOUBLE) / past_count AS past_mean
FROM past WHERE past_count >= 10 AND size * past_count > 10 * past_sum
