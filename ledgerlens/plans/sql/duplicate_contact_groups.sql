SELECT contact_type, contact_value, count(DISTINCT customer_id) AS customers, min(customer_id) AS smallest_customer_id
FROM (
    SELECT customer_id, 'email' AS contact_type, email AS contact_value FROM dim_customer WHERE is_current
    UNION ALL
    SELECT customer_id, 'mobile', mobile FROM dim_customer WHERE is_current AND starts_with(mobile, '0')
)
WHERE contact_value IS NOT NULL
GROUP BY contact_type, contact_value
HAVING count(DISTINCT customer_id) > 1
