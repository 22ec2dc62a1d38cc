SELECT * FROM stage_transaction_history
