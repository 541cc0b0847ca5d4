WITH quality_base AS (
  SELECT p.id AS product_id, p.name, p.category, p.rating, p.reviews, CAST(s.q AS BIGINT) AS total_sold
  FROM wh_dim_product p LEFT JOIN (
    SELECT product_id, sum(quantity) AS q FROM wh_fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) s
  ON p.id = s.product_id), p AS (SELECT CAST(rating AS DOUBLE) x, CAST(total_sold AS DOUBLE) y FROM quality_base WHERE rating IS NOT NULL AND total_sold IS NOT NULL),
s AS (SELECT count(*) n, covar_samp(x, y) cxy, var_samp(x) vx, var_samp(y) vy, avg(x) mx, avg(y) my FROM p)
SELECT n AS pairs,
  CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN 1 - (sum_res / sum_tot) END AS r2
FROM s, (SELECT sum(power(y - (s2.my - (s2.cxy / s2.vx) * s2.mx) - (s2.cxy / s2.vx) * x, 2)) AS sum_res,
                sum(power(y - s2.my, 2)) AS sum_tot
         FROM p, (SELECT * FROM s WHERE vx > 0) s2)
