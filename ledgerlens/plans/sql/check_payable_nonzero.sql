SELECT transaction_pk, transaction_id, status, transaction_ts FROM stage_transaction_history
WHERE upper(trim(status, ' ')) IN ('SUCCESS', 'PENDING') AND transaction_amount = 0
