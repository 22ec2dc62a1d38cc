SELECT * FROM stage_product_enrollments
