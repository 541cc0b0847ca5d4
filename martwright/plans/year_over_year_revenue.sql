WITH time_base AS (
  SELECT year, month, quarter, CAST(sum(total_price) AS DECIMAL(20,2)) AS monthly_revenue,
         CASE WHEN count(quantity) > 0 THEN CAST(sum(quantity) AS DOUBLE) / count(quantity) END AS avg_order_size,
         count(*) AS order_count
  FROM (SELECT d.year, d.month, d.quarter, f.total_price, f.quantity
        FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id)
  GROUP BY year, month, quarter), ym AS (SELECT year, month, CAST(sum(monthly_revenue) AS DECIMAL(20,2)) AS monthly_revenue FROM time_base GROUP BY year, month)
SELECT a.year, a.month, a.monthly_revenue, b.monthly_revenue AS prior_year_revenue,
  CAST(a.monthly_revenue - b.monthly_revenue AS DECIMAL(21,2)) AS change,
  CASE WHEN b.monthly_revenue <> 0 THEN CAST(a.monthly_revenue - b.monthly_revenue AS DOUBLE) / CAST(b.monthly_revenue AS DOUBLE) END AS change_ratio
FROM ym a LEFT JOIN ym b ON b.year = a.year - 1 AND b.month = a.month
ORDER BY a.year, a.month
