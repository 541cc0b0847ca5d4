WITH quality_base AS (
  SELECT p.id AS product_id, p.name, p.category, p.rating, p.reviews, CAST(s.q AS BIGINT) AS total_sold
  FROM wh_dim_product p LEFT JOIN (
    SELECT product_id, sum(quantity) AS q FROM wh_fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) s
  ON p.id = s.product_id), p AS (SELECT CAST(rating AS DOUBLE) x, CAST(total_sold AS DOUBLE) y FROM quality_base WHERE rating IS NOT NULL AND total_sold IS NOT NULL)
SELECT count(*) AS pairs, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation FROM p
