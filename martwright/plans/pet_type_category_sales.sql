WITH pairs AS (
  SELECT customer_pet_type AS pet_type, pet_category,
    COUNT(*) AS sales,
    CAST(SUM(sale_quantity) AS BIGINT) AS units,
    CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS revenue
  FROM mock_data
  GROUP BY customer_pet_type, pet_category
)
SELECT pet_type, pet_category, sales, units, revenue,
  CAST(SUM(revenue) OVER (PARTITION BY pet_type) AS DECIMAL(20,2)) AS pet_type_revenue,
  CASE WHEN SUM(revenue) OVER (PARTITION BY pet_type) <> 0
       THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY pet_type) AS DOUBLE) END AS revenue_share
FROM pairs
