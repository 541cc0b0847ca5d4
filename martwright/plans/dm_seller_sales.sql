WITH seller_base AS (
  SELECT id AS seller_id, first_name, last_name, country,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN count(total_price) > 0 THEN CAST(CAST(sign(CAST(sum(total_price) * 100 AS HUGEINT)) * ((abs(CAST(sum(total_price) * 100 AS HUGEINT)) * 20000 + count(total_price)) // (2 * count(total_price))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_check,
         count(*) AS order_count
  FROM (SELECT s.id, s.first_name, s.last_name, s.country, f.total_price
        FROM wh_fact_sales f JOIN wh_dim_seller s ON f.seller_id = s.id)
  GROUP BY id, first_name, last_name, country)
SELECT seller_id, first_name, last_name, country, total_revenue, avg_check, order_count,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CAST(CASE WHEN rank() OVER (ORDER BY total_revenue DESC NULLS LAST) <= 10 THEN 1 ELSE 0 END AS INTEGER) AS is_top10,
  CAST(sum(total_revenue) OVER (PARTITION BY country) AS DECIMAL(30,2)) AS country_revenue
FROM seller_base ORDER BY total_revenue DESC NULLS LAST, seller_id
