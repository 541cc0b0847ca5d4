SELECT supplier_name, contact, email, phone, address, city, country, CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST) AS INTEGER) AS id FROM (SELECT supplier_name AS supplier_name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name ORDER BY supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS __rn FROM mock_data) WHERE __rn = 1)
