SELECT d.year, d.month, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS monthly_revenue, count(*) AS order_count FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id GROUP BY d.year, d.month
