WITH first_copies AS (
    SELECT arg_min(
        {'c': customer_id, 'd': transaction_date, 'a': transaction_amount},
        (landed_at, source_file, transaction_amount, coalesce(customer_id, 9223372036854775807))
    ) AS t
    FROM stage_tx_arrival GROUP BY transaction_pk
), events AS (
    SELECT t.c AS customer_id, t.d AS activity_date, CAST(t.a AS DECIMAL(18, 2)) AS amount FROM first_copies WHERE t.a <> 0
    UNION ALL
    SELECT customer_id, interaction_date, NULL FROM crm_interaction_feed
)
SELECT customer_id, activity_date, count(amount) AS txn_count,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS txn_amount, count(*) - count(amount) AS interaction_count
FROM events WHERE customer_id IS NOT NULL GROUP BY ALL
