WITH by_customer AS (
  SELECT s.country AS seller_country, f.customer_id,
    SUM(f.total_price) AS revenue, COUNT(*) AS sales
  FROM wh_fact_sales f LEFT JOIN wh_dim_seller s ON f.seller_id = s.id
  GROUP BY s.country, f.customer_id
)
SELECT b.seller_country, c.country AS customer_country,
  CAST(SUM(b.sales) AS BIGINT) AS sales,
  CAST(SUM(b.revenue) AS DECIMAL(20,2)) AS revenue,
  COUNT(b.customer_id) AS buyers,
  b.seller_country <> c.country AS cross_border
FROM by_customer b LEFT JOIN wh_dim_customer c ON b.customer_id = c.id
GROUP BY b.seller_country, c.country
