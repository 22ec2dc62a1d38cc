SELECT customer_id, first_name, last_name, email, mobile, gender, date_of_birth, signup_date, valid_from
FROM dim_customer
WHERE valid_from <= TIMESTAMP '2024-05-15 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-05-15 12:00:00' < valid_to)
