SELECT 'customer_first_name' AS column_name, count(*) AS rows, CAST(max(length(customer_first_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_first_name) > 100 HAVING count(*) > 0
UNION ALL SELECT 'customer_last_name' AS column_name, count(*) AS rows, CAST(max(length(customer_last_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_last_name) > 100 HAVING count(*) > 0
UNION ALL SELECT 'customer_email' AS column_name, count(*) AS rows, CAST(max(length(customer_email)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_email) > 200 HAVING count(*) > 0
UNION ALL SELECT 'customer_country' AS column_name, count(*) AS rows, CAST(max(length(customer_country)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_country) > 100 HAVING count(*) > 0
UNION ALL SELECT 'customer_postal_code' AS column_name, count(*) AS rows, CAST(max(length(customer_postal_code)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_postal_code) > 50 HAVING count(*) > 0
UNION ALL SELECT 'customer_pet_type' AS column_name, count(*) AS rows, CAST(max(length(customer_pet_type)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_pet_type) > 50 HAVING count(*) > 0
UNION ALL SELECT 'customer_pet_name' AS column_name, count(*) AS rows, CAST(max(length(customer_pet_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_pet_name) > 100 HAVING count(*) > 0
UNION ALL SELECT 'customer_pet_breed' AS column_name, count(*) AS rows, CAST(max(length(customer_pet_breed)) AS INTEGER) AS max_length FROM mock_data WHERE length(customer_pet_breed) > 100 HAVING count(*) > 0
UNION ALL SELECT 'seller_first_name' AS column_name, count(*) AS rows, CAST(max(length(seller_first_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(seller_first_name) > 100 HAVING count(*) > 0
UNION ALL SELECT 'seller_last_name' AS column_name, count(*) AS rows, CAST(max(length(seller_last_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(seller_last_name) > 100 HAVING count(*) > 0
UNION ALL SELECT 'seller_email' AS column_name, count(*) AS rows, CAST(max(length(seller_email)) AS INTEGER) AS max_length FROM mock_data WHERE length(seller_email) > 200 HAVING count(*) > 0
UNION ALL SELECT 'seller_country' AS column_name, count(*) AS rows, CAST(max(length(seller_country)) AS INTEGER) AS max_length FROM mock_data WHERE length(seller_country) > 100 HAVING count(*) > 0
UNION ALL SELECT 'seller_postal_code' AS column_name, count(*) AS rows, CAST(max(length(seller_postal_code)) AS INTEGER) AS max_length FROM mock_data WHERE length(seller_postal_code) > 50 HAVING count(*) > 0
UNION ALL SELECT 'product_name' AS column_name, count(*) AS rows, CAST(max(length(product_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_name) > 200 HAVING count(*) > 0
UNION ALL SELECT 'product_category' AS column_name, count(*) AS rows, CAST(max(length(product_category)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_category) > 100 HAVING count(*) > 0
UNION ALL SELECT 'sale_date' AS column_name, count(*) AS rows, CAST(max(length(sale_date)) AS INTEGER) AS max_length FROM mock_data WHERE length(sale_date) > 20 HAVING count(*) > 0
UNION ALL SELECT 'store_name' AS column_name, count(*) AS rows, CAST(max(length(store_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(store_name) > 200 HAVING count(*) > 0
UNION ALL SELECT 'store_location' AS column_name, count(*) AS rows, CAST(max(length(store_location)) AS INTEGER) AS max_length FROM mock_data WHERE length(store_location) > 200 HAVING count(*) > 0
UNION ALL SELECT 'store_city' AS column_name, count(*) AS rows, CAST(max(length(store_city)) AS INTEGER) AS max_length FROM mock_data WHERE length(store_city) > 100 HAVING count(*) > 0
UNION ALL SELECT 'store_state' AS column_name, count(*) AS rows, CAST(max(length(store_state)) AS INTEGER) AS max_length FROM mock_data WHERE length(store_state) > 50 HAVING count(*) > 0
UNION ALL SELECT 'store_country' AS column_name, count(*) AS rows, CAST(max(length(store_country)) AS INTEGER) AS max_length FROM mock_data WHERE length(store_country) > 100 HAVING count(*) > 0
UNION ALL SELECT 'store_phone' AS column_name, count(*) AS rows, CAST(max(length(store_phone)) AS INTEGER) AS max_length FROM mock_data WHERE length(store_phone) > 50 HAVING count(*) > 0
UNION ALL SELECT 'store_email' AS column_name, count(*) AS rows, CAST(max(length(store_email)) AS INTEGER) AS max_length FROM mock_data WHERE length(store_email) > 200 HAVING count(*) > 0
UNION ALL SELECT 'pet_category' AS column_name, count(*) AS rows, CAST(max(length(pet_category)) AS INTEGER) AS max_length FROM mock_data WHERE length(pet_category) > 100 HAVING count(*) > 0
UNION ALL SELECT 'product_color' AS column_name, count(*) AS rows, CAST(max(length(product_color)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_color) > 50 HAVING count(*) > 0
UNION ALL SELECT 'product_size' AS column_name, count(*) AS rows, CAST(max(length(product_size)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_size) > 50 HAVING count(*) > 0
UNION ALL SELECT 'product_brand' AS column_name, count(*) AS rows, CAST(max(length(product_brand)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_brand) > 100 HAVING count(*) > 0
UNION ALL SELECT 'product_material' AS column_name, count(*) AS rows, CAST(max(length(product_material)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_material) > 100 HAVING count(*) > 0
UNION ALL SELECT 'product_release_date' AS column_name, count(*) AS rows, CAST(max(length(product_release_date)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_release_date) > 20 HAVING count(*) > 0
UNION ALL SELECT 'product_expiry_date' AS column_name, count(*) AS rows, CAST(max(length(product_expiry_date)) AS INTEGER) AS max_length FROM mock_data WHERE length(product_expiry_date) > 20 HAVING count(*) > 0
UNION ALL SELECT 'supplier_name' AS column_name, count(*) AS rows, CAST(max(length(supplier_name)) AS INTEGER) AS max_length FROM mock_data WHERE length(supplier_name) > 200 HAVING count(*) > 0
UNION ALL SELECT 'supplier_contact' AS column_name, count(*) AS rows, CAST(max(length(supplier_contact)) AS INTEGER) AS max_length FROM mock_data WHERE length(supplier_contact) > 200 HAVING count(*) > 0
UNION ALL SELECT 'supplier_email' AS column_name, count(*) AS rows, CAST(max(length(supplier_email)) AS INTEGER) AS max_length FROM mock_data WHERE length(supplier_email) > 200 HAVING count(*) > 0
UNION ALL SELECT 'supplier_phone' AS column_name, count(*) AS rows, CAST(max(length(supplier_phone)) AS INTEGER) AS max_length FROM mock_data WHERE length(supplier_phone) > 50 HAVING count(*) > 0
UNION ALL SELECT 'supplier_address' AS column_name, count(*) AS rows, CAST(max(length(supplier_address)) AS INTEGER) AS max_length FROM mock_data WHERE length(supplier_address) > 200 HAVING count(*) > 0
UNION ALL SELECT 'supplier_city' AS column_name, count(*) AS rows, CAST(max(length(supplier_city)) AS INTEGER) AS max_length FROM mock_data WHERE length(supplier_city) > 100 HAVING count(*) > 0
UNION ALL SELECT 'supplier_country' AS column_name, count(*) AS rows, CAST(max(length(supplier_country)) AS INTEGER) AS max_length FROM mock_data WHERE length(supplier_country) > 100 HAVING count(*) > 0
