WITH time_base AS (
  SELECT year, month, quarter, CAST(sum(total_price) AS DECIMAL(20,2)) AS monthly_revenue,
         CASE WHEN count(quantity) > 0 THEN CAST(sum(quantity) AS DOUBLE) / count(quantity) END AS avg_order_size,
         count(*) AS order_count
  FROM (SELECT d.year, d.month, d.quarter, f.total_price, f.quantity
        FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id)
  GROUP BY year, month, quarter) SELECT year, month, monthly_revenue, avg_order_size, order_count FROM time_base ORDER BY year, month
