SELECT a.product_id, a.customer_id, a.enrollment_pk AS old_enrollment_pk, b.enrollment_pk AS new_enrollment_pk,
    b.valid_from AS changed_at, a.product_type IS NOT DISTINCT FROM b.product_type AS same_type
FROM enrollment_history a
JOIN enrollment_history b
  ON a.product_id = b.product_id AND a.customer_id = b.customer_id AND a.valid_to = b.valid_from
 AND a.enrollment_pk <> b.enrollment_pk
