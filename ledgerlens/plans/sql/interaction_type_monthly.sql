SELECT CAST(date_trunc('month', interaction_date) AS DATE) AS month_start,
    coalesce(nullif(lower(trim(interaction_type, ' ')), ''), 'unknown') AS channel,
    count(*) AS interactions, count(DISTINCT customer_id) AS customers
FROM stage_crm_interactions GROUP BY ALL
