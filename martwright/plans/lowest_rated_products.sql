WITH quality_base AS (
  SELECT p.id AS product_id, p.name, p.category, p.rating, p.reviews, CAST(s.q AS BIGINT) AS total_sold
  FROM wh_dim_product p LEFT JOIN (
    SELECT product_id, sum(quantity) AS q FROM wh_fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) s
  ON p.id = s.product_id) SELECT name, category, rating, reviews, total_sold FROM quality_base ORDER BY rating ASC NULLS LAST, product_id LIMIT 10
