WITH quality_base AS (
  SELECT p.id AS product_id, p.name, p.category, p.rating, p.reviews, CAST(s.q AS BIGINT) AS total_sold
  FROM wh_dim_product p LEFT JOIN (
    SELECT product_id, sum(quantity) AS q FROM wh_fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) s
  ON p.id = s.product_id)
SELECT product_id, name, category, rating, reviews, total_sold,
  CAST(rank() OVER (ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rating_desc_rank,
  CAST(rank() OVER (ORDER BY rating ASC NULLS FIRST) AS INTEGER) AS rating_asc_rank,
  CAST(rank() OVER (ORDER BY reviews DESC NULLS LAST) AS INTEGER) AS reviews_rank
FROM quality_base ORDER BY rating DESC NULLS LAST, product_id
