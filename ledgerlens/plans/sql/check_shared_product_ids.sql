SELECT product_id, count(*) AS current_versions, array_to_string(list_sort(list(enrollment_pk)), ',') AS enrollment_pks
FROM dim_product WHERE is_current GROUP BY product_id HAVING count(*) > 1
