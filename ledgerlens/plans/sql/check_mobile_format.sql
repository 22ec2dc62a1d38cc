SELECT customer_id, extract_date, mobile FROM stage_customer WHERE mobile IS NOT NULL AND NOT starts_with(mobile, '0')
