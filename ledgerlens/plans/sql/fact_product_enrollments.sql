SELECT * FROM fact_product_enrollments
