WITH contacts AS (
    SELECT date_trunc('month', interaction_date)::DATE AS month_start,
           coalesce(nullif(lower(trim(interaction_type, ' ')), ''), 'unknown') AS channel,
           EXISTS (
               SELECT 1 FROM transaction_history_feed t
               WHERE t.customer_id = c.customer_id AND t.transaction_amount <> 0
                 AND date_diff('day', c.interaction_date, CAST(t.transaction_date AS DATE)) BETWEEN 1 AND 30
           ) AS paid
    FROM crm_interaction_feed c WHERE customer_id IS NOT NULL
)
SELECT month_start, channel, count(*) AS contacts, count(*) FILTER (paid) AS followed, count(*) FILTER (paid) / count(*) AS follow_rate
FROM contacts GROUP BY ALL
