SELECT store_name, location, city, state, country, phone, email, CAST(row_number() OVER (ORDER BY store_name NULLS FIRST) AS INTEGER) AS id FROM (SELECT store_name AS store_name, store_location AS location, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM (SELECT *, row_number() OVER (PARTITION BY store_name ORDER BY store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST) AS __rn FROM mock_data) WHERE __rn = 1)
