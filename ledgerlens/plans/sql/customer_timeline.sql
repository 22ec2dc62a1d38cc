WITH happened AS (
    SELECT DISTINCT customer_id, date_trunc('second', transaction_ts) AS event_ts, 'transaction' AS event_type,
           transaction_pk AS event_key, transaction_amount AS amount
    FROM stage_transaction_history
    UNION ALL
    SELECT customer_id, interaction_date::TIMESTAMP, 'contact', interaction_pk, NULL FROM stage_crm_interactions
    UNION ALL
    SELECT DISTINCT customer_id, enrollment_date::TIMESTAMP, 'product_opened', product_id::VARCHAR, NULL::DOUBLE
    FROM product_enrollment_feed WHERE enrollment_date IS NOT NULL
    UNION ALL
    SELECT customer_id, valid_from, 'profile_change', customer_id::VARCHAR, NULL FROM dim_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) > 1
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_ts NULLS FIRST, event_type, event_key NULLS FIRST, amount NULLS FIRST) AS event_no,
       event_ts, event_type, event_key, amount
FROM happened WHERE customer_id IN (SELECT customer_id FROM dim_customer)
