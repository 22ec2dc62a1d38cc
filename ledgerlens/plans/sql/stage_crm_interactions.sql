SELECT * FROM stage_crm_interactions
