SELECT tm.hour, count(*) AS txn_count,
    CAST(round(sum(CAST(t.transaction_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_amount,
    count(*) FILTER (WHERE t.transaction_amount = 0) AS zero_amount_rows
FROM fact_transactions t JOIN dim_time tm ON tm.time_pk = t.transaction_time_pk
GROUP BY tm.hour
