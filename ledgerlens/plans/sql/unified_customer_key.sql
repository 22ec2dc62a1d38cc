WITH k AS (
    SELECT DISTINCT customer_id,
        md5(coalesce(lower(trim(first_name, ' ')), '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(lower(trim(last_name, ' ')), '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(strftime(date_of_birth, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')) AS unified_key
    FROM stage_customer WHERE extract_date = (SELECT max(extract_date) FROM customer_feed)
)
SELECT customer_id, unified_key, count(DISTINCT customer_id) OVER (PARTITION BY unified_key) AS key_shared_by FROM k
