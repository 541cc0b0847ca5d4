SELECT sale_product_id AS id, product_name AS name, product_category AS category, product_price AS price, product_weight AS weight, product_color AS color, product_size AS size, product_brand AS brand, product_material AS material, product_description AS description, product_rating AS rating, product_reviews AS reviews, product_release_date AS release_date, product_expiry_date AS expiry_date FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY product_name NULLS FIRST, product_category NULLS FIRST, product_price NULLS FIRST, product_weight NULLS FIRST, product_color NULLS FIRST, product_size NULLS FIRST, product_brand NULLS FIRST, product_material NULLS FIRST, product_description NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST, product_release_date NULLS FIRST, product_expiry_date NULLS FIRST) AS __rn FROM mock_data) WHERE __rn = 1
