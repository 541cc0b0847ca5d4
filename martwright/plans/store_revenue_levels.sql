WITH sales AS (
  SELECT s.country, s.city, s.id AS store_id, s.store_name, f.total_price FROM wh_fact_sales f JOIN wh_dim_store s ON f.store_id = s.id),
levels AS (
  SELECT 'total' AS level, NULL AS country, NULL AS city, NULL AS store_id, NULL AS store_name, sum(total_price) AS revenue, count(*) AS sale_count
  FROM sales HAVING count(*) > 0
  UNION ALL SELECT 'country', country, NULL, NULL, NULL, sum(total_price), count(*) FROM sales GROUP BY country
  UNION ALL SELECT 'city', country, city, NULL, NULL, sum(total_price), count(*) FROM sales GROUP BY country, city
  UNION ALL SELECT 'store', country, city, store_id, any_value(store_name), sum(total_price), count(*) FROM sales GROUP BY country, city, store_id)
SELECT l.level, l.country, l.city, CAST(l.store_id AS INTEGER) AS store_id, l.store_name, CAST(l.revenue AS DECIMAL(20,2)) AS revenue, l.sale_count,
       CAST(l.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) AS parent_share
FROM levels l LEFT JOIN levels p
  ON p.level = CASE l.level WHEN 'store' THEN 'city' WHEN 'city' THEN 'country' WHEN 'country' THEN 'total' END
 AND (l.level = 'country' OR p.country IS NOT DISTINCT FROM l.country) AND (l.level <> 'store' OR p.city IS NOT DISTINCT FROM l.city)
