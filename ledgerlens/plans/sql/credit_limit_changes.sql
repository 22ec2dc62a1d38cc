SELECT b.enrollment_pk, b.product_id, b.customer_id, b.valid_from AS changed_at,
    a.credit_limit AS old_limit, b.credit_limit AS new_limit
FROM enrollment_history a
JOIN enrollment_history b ON a.enrollment_pk = b.enrollment_pk AND a.valid_to = b.valid_from
WHERE a.credit_limit IS DISTINCT FROM b.credit_limit
