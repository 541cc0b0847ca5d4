WITH sales AS (
  SELECT s.id AS store_id, s.store_name, CAST(isodow(d.date) AS INTEGER) AS weekday,
         CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue, count(*) AS sale_count
  FROM wh_fact_sales f JOIN wh_dim_store s ON f.store_id = s.id JOIN wh_dim_date d ON f.date_id = d.id
  GROUP BY ALL)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS revenue_share
FROM sales
