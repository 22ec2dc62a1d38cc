SELECT 'stage_customer' AS relation, 'gender' AS column_name, gender AS value, count(*) AS occurrences
FROM stage_customer WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female') GROUP BY gender
UNION ALL
SELECT 'stage_crm_interactions', 'interaction_type', interaction_type, count(*)
FROM stage_crm_interactions WHERE interaction_type IS NOT NULL AND interaction_type NOT IN ('call', 'email', 'chat') GROUP BY interaction_type
UNION ALL
SELECT 'dim_interactions', 'interaction_type', interaction_type, count(*)
FROM dim_interactions WHERE interaction_type IS NOT NULL AND interaction_type NOT IN ('call', 'email', 'chat') GROUP BY interaction_type
