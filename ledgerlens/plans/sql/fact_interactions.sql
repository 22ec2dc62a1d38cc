SELECT * FROM fact_interactions
