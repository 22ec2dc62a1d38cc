WITH payments AS (
    SELECT customer_id, transaction_ts, max(transaction_pk) AS transaction_pk, arg_max(transaction_amount, transaction_pk) AS transaction_amount
    FROM fact_transactions GROUP BY ALL
)
SELECT i.interaction_pk, i.customer_id, i.interaction_date, p.transaction_pk, p.transaction_amount,
    CAST(date_diff('day', CAST(p.transaction_ts AS DATE), i.interaction_date) AS INTEGER) AS days_since
FROM stage_crm_interactions i
ASOF LEFT JOIN payments p ON i.customer_id = p.customer_id AND CAST(i.interaction_date AS TIMESTAMP) > p.transaction_ts
