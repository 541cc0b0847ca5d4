WITH parsed AS (
  SELECT sale_product_id AS product_id, sale_total_price,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_day,
    CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS release_day,
    CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS expiry_day
  FROM mock_data
)
SELECT product_id,
  COUNT(*) FILTER (WHERE sale_day < release_day) AS sales_before_release,
  CAST(COALESCE(SUM(sale_total_price) FILTER (WHERE sale_day < release_day), 0) AS DECIMAL(20,2)) AS revenue_before_release,
  COUNT(*) FILTER (WHERE sale_day > expiry_day) AS sales_after_expiry,
  CAST(COALESCE(SUM(sale_total_price) FILTER (WHERE sale_day > expiry_day), 0) AS DECIMAL(20,2)) AS revenue_after_expiry
FROM parsed
WHERE sale_day < release_day OR sale_day > expiry_day
GROUP BY product_id
