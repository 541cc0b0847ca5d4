SELECT sale_seller_id AS id, seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email, seller_country AS country, seller_postal_code AS postal_code FROM (SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY seller_first_name NULLS FIRST, seller_last_name NULLS FIRST, seller_email NULLS FIRST, seller_country NULLS FIRST, seller_postal_code NULLS FIRST) AS __rn FROM mock_data) WHERE __rn = 1
