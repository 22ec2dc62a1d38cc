SELECT 'stage_transaction_history' AS relation, transaction_pk AS row_key, transaction_date AS event_date
FROM stage_transaction_history WHERE transaction_date > DATE '2024-12-31'
UNION ALL
SELECT 'stage_crm_interactions', interaction_pk, interaction_date
FROM stage_crm_interactions WHERE interaction_date > DATE '2024-12-31'
