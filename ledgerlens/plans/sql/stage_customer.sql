SELECT * FROM stage_customer
