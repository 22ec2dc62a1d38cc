SELECT * FROM dim_interactions
