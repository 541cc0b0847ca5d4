WITH product_base AS (
  SELECT p.id AS product_id, p.name, p.category, p.rating, p.reviews,
         CAST(s.q AS BIGINT) AS total_quantity, CAST(s.r AS DECIMAL(20,2)) AS total_revenue
  FROM wh_dim_product p LEFT JOIN (
    SELECT product_id, sum(quantity) AS q, sum(total_price) AS r
    FROM wh_fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) s ON p.id = s.product_id) SELECT product_id, name, category, total_quantity, total_revenue FROM product_base ORDER BY total_quantity DESC NULLS LAST, product_id LIMIT 10
