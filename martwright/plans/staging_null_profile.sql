SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_first_name' AS column_name, count(*) FILTER (WHERE customer_first_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_first_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_last_name' AS column_name, count(*) FILTER (WHERE customer_last_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_last_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_age' AS column_name, count(*) FILTER (WHERE customer_age IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_email' AS column_name, count(*) FILTER (WHERE customer_email IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_email, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_country' AS column_name, count(*) FILTER (WHERE customer_country IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_country, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_postal_code' AS column_name, count(*) FILTER (WHERE customer_postal_code IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_postal_code, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_pet_type' AS column_name, count(*) FILTER (WHERE customer_pet_type IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_pet_type, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_pet_name' AS column_name, count(*) FILTER (WHERE customer_pet_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_pet_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'customer_pet_breed' AS column_name, count(*) FILTER (WHERE customer_pet_breed IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(customer_pet_breed, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'seller_first_name' AS column_name, count(*) FILTER (WHERE seller_first_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(seller_first_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'seller_last_name' AS column_name, count(*) FILTER (WHERE seller_last_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(seller_last_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'seller_email' AS column_name, count(*) FILTER (WHERE seller_email IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(seller_email, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'seller_country' AS column_name, count(*) FILTER (WHERE seller_country IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(seller_country, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'seller_postal_code' AS column_name, count(*) FILTER (WHERE seller_postal_code IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(seller_postal_code, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_category' AS column_name, count(*) FILTER (WHERE product_category IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_category, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_price' AS column_name, count(*) FILTER (WHERE product_price IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_quantity' AS column_name, count(*) FILTER (WHERE product_quantity IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(sale_date, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'sale_customer_id' AS column_name, count(*) FILTER (WHERE sale_customer_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'sale_seller_id' AS column_name, count(*) FILTER (WHERE sale_seller_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'sale_product_id' AS column_name, count(*) FILTER (WHERE sale_product_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'sale_quantity' AS column_name, count(*) FILTER (WHERE sale_quantity IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'sale_total_price' AS column_name, count(*) FILTER (WHERE sale_total_price IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(store_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'store_location' AS column_name, count(*) FILTER (WHERE store_location IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(store_location, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'store_city' AS column_name, count(*) FILTER (WHERE store_city IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(store_city, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'store_state' AS column_name, count(*) FILTER (WHERE store_state IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(store_state, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'store_country' AS column_name, count(*) FILTER (WHERE store_country IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(store_country, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'store_phone' AS column_name, count(*) FILTER (WHERE store_phone IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(store_phone, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'store_email' AS column_name, count(*) FILTER (WHERE store_email IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(store_email, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'pet_category' AS column_name, count(*) FILTER (WHERE pet_category IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(pet_category, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_weight' AS column_name, count(*) FILTER (WHERE product_weight IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_color' AS column_name, count(*) FILTER (WHERE product_color IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_color, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_size' AS column_name, count(*) FILTER (WHERE product_size IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_size, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_brand' AS column_name, count(*) FILTER (WHERE product_brand IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_brand, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_material' AS column_name, count(*) FILTER (WHERE product_material IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_material, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_description' AS column_name, count(*) FILTER (WHERE product_description IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_description, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_rating' AS column_name, count(*) FILTER (WHERE product_rating IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_reviews' AS column_name, count(*) FILTER (WHERE product_reviews IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_release_date' AS column_name, count(*) FILTER (WHERE product_release_date IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_release_date, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'product_expiry_date' AS column_name, count(*) FILTER (WHERE product_expiry_date IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(product_expiry_date, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'supplier_name' AS column_name, count(*) FILTER (WHERE supplier_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(supplier_name, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'supplier_contact' AS column_name, count(*) FILTER (WHERE supplier_contact IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(supplier_contact, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'supplier_email' AS column_name, count(*) FILTER (WHERE supplier_email IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(supplier_email, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'supplier_phone' AS column_name, count(*) FILTER (WHERE supplier_phone IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(supplier_phone, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'supplier_address' AS column_name, count(*) FILTER (WHERE supplier_address IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(supplier_address, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'supplier_city' AS column_name, count(*) FILTER (WHERE supplier_city IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(supplier_city, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'supplier_country' AS column_name, count(*) FILTER (WHERE supplier_country IS NULL) AS null_count, count(*) FILTER (WHERE regexp_full_match(supplier_country, '[ \t\r\n]*')) AS blank_count, count(*) AS row_count FROM mock_data
