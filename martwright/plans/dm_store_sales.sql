WITH store_base AS (
  SELECT id AS store_id, store_name, city, country,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN count(total_price) > 0 THEN CAST(CAST(sign(CAST(sum(total_price) * 100 AS HUGEINT)) * ((abs(CAST(sum(total_price) * 100 AS HUGEINT)) * 20000 + count(total_price)) // (2 * count(total_price))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_check,
         count(*) AS order_count
  FROM (SELECT s.id, s.store_name, s.city, s.country, f.total_price
        FROM wh_fact_sales f JOIN wh_dim_store s ON f.store_id = s.id)
  GROUP BY id, store_name, city, country)
SELECT store_id, store_name, city, country, total_revenue, avg_check, order_count,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CAST(CASE WHEN rank() OVER (ORDER BY total_revenue DESC NULLS LAST) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_top5,
  CAST(sum(total_revenue) OVER (PARTITION BY city) AS DECIMAL(30,2)) AS city_revenue,
  CAST(sum(total_revenue) OVER (PARTITION BY country) AS DECIMAL(30,2)) AS country_revenue
FROM store_base ORDER BY total_revenue DESC NULLS LAST, store_id
