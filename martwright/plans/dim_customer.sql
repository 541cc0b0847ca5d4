SELECT sale_customer_id AS id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_age NULLS FIRST, customer_email NULLS FIRST, customer_country NULLS FIRST, customer_postal_code NULLS FIRST) AS __rn FROM mock_data) WHERE __rn = 1
