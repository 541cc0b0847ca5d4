WITH days AS (
  SELECT f.store_id, d.date, sum(f.total_price) AS revenue FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id
  WHERE d.date IS NOT NULL GROUP BY ALL HAVING sum(f.total_price) > 0),
numbered AS (SELECT *, row_number() OVER (PARTITION BY store_id, isodow(date) ORDER BY date) AS n FROM days),
usual AS (
  SELECT a.store_id, a.date, a.revenue, median(CAST(b.revenue AS DOUBLE)) AS usual_revenue
  FROM numbered a JOIN numbered b ON a.store_id = b.store_id AND isodow(a.date) = isodow(b.date) AND b.n BETWEEN a.n - 26 AND a.n - 1
  WHERE a.n > 8 GROUP BY ALL),
factors AS (
  SELECT u.store_id, u.date, u.revenue, u.usual_revenue, greatest(u.revenue / u.usual_revenue, u.usual_revenue / u.revenue) AS factor,
         median(greatest(b.revenue / u.usual_revenue, u.usual_revenue / b.revenue)) AS usual_factor
  FROM usual u JOIN numbered a ON u.store_id = a.store_id AND u.date = a.date
  JOIN numbered b ON a.store_id = b.store_id AND isodow(a.date) = isodow(b.date) AND b.n BETWEEN a.n - 26 AND a.n - 1
  GROUP BY ALL)
SELECT CAST(store_id AS INTEGER) AS store_id, date, CAST(revenue AS DECIMAL(20,2)) AS revenue, usual_revenue, factor, usual_factor
FROM factors WHERE factor > usual_factor ** 4
