SELECT p.customer_id, p.products_held_count, a.last_activity_date
FROM profiles p
LEFT JOIN (
    SELECT customer_id, max(d.date) AS last_activity_date FROM (
        SELECT customer_id, transaction_date_pk AS k FROM fact_transactions
        UNION ALL SELECT customer_id, interaction_date_pk FROM fact_interactions) e
    JOIN dim_date d ON d.date_pk = e.k
    WHERE d.date <= DATE '2024-12-31' GROUP BY customer_id) a ON a.customer_id = p.customer_id
WHERE NOT p.is_active90 AND p.products_held_count > 0
