SELECT 'customer' AS dimension, CAST(k AS VARCHAR) AS key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows FROM (SELECT sale_customer_id AS k, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, count(*) AS n FROM mock_data GROUP BY ALL) GROUP BY k HAVING count(*) >= 2
UNION ALL SELECT 'seller' AS dimension, CAST(k AS VARCHAR) AS key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows FROM (SELECT sale_seller_id AS k, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code, count(*) AS n FROM mock_data GROUP BY ALL) GROUP BY k HAVING count(*) >= 2
UNION ALL SELECT 'product' AS dimension, CAST(k AS VARCHAR) AS key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows FROM (SELECT sale_product_id AS k, product_name, product_category, product_price, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, product_release_date, product_expiry_date, count(*) AS n FROM mock_data GROUP BY ALL) GROUP BY k HAVING count(*) >= 2
UNION ALL SELECT 'store' AS dimension, CAST(k AS VARCHAR) AS key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows FROM (SELECT store_name AS k, store_location, store_city, store_state, store_country, store_phone, store_email, count(*) AS n FROM mock_data GROUP BY ALL) GROUP BY k HAVING count(*) >= 2
UNION ALL SELECT 'supplier' AS dimension, CAST(k AS VARCHAR) AS key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows FROM (SELECT supplier_name AS k, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country, count(*) AS n FROM mock_data GROUP BY ALL) GROUP BY k HAVING count(*) >= 2
