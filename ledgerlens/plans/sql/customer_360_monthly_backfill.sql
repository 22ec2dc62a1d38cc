WITH ends AS (
    SELECT CAST(last_day(make_date(2024, m, 1)) AS DATE) AS as_of_date FROM range(1, 13) t(m)
), tx AS (
    SELECT e.as_of_date, t.customer_id, count(*) AS n,
        sum(CAST(t.transaction_amount AS DECIMAL(18, 2))) AS s, max(d.date) AS last_tx
    FROM fact_transactions t JOIN dim_date d ON d.date_pk = t.transaction_date_pk
    JOIN ends e ON d.date BETWEEN e.as_of_date - INTERVAL 89 DAY AND e.as_of_date
    WHERE t.transaction_amount <> 0 AND t.customer_id IS NOT NULL
    GROUP BY ALL
), intr AS (
    SELECT e.as_of_date, f.customer_id, max(d.date) AS last_in
    FROM fact_interactions f JOIN dim_date d ON d.date_pk = f.interaction_date_pk
    JOIN ends e ON d.date BETWEEN e.as_of_date - INTERVAL 89 DAY AND e.as_of_date
    WHERE f.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT as_of_date, customer_id, CAST(coalesce(tx.n, 0) AS BIGINT) AS txn_count_90d,
    coalesce(CAST(round(tx.s, 2) AS DOUBLE), 0.0) AS txn_amount_90d,
    tx.last_tx AS last_transaction_date, intr.last_in AS last_interaction_date
FROM tx FULL OUTER JOIN intr USING (as_of_date, customer_id)
WHERE customer_id IN (SELECT customer_id FROM dim_customer WHERE is_current)
