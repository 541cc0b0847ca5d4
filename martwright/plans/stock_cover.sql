WITH parsed AS (
  SELECT sale_product_id AS product_id, product_quantity, sale_quantity,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
  FROM mock_data),
used AS (SELECT * FROM parsed WHERE product_id IS NOT NULL AND day IS NOT NULL),
stocks AS (
  SELECT product_id, product_quantity AS stock, row_number() OVER (PARTITION BY product_id ORDER BY day DESC, product_quantity) AS place
  FROM used WHERE product_quantity IS NOT NULL),
sold AS (
  SELECT product_id, CAST(coalesce(sum(sale_quantity) FILTER (WHERE day > (SELECT max(day) FROM used) - 90), 0) AS BIGINT) AS units_sold
  FROM used GROUP BY product_id)
SELECT sold.product_id, stock, units_sold, CASE WHEN units_sold > 0 THEN CAST(stock AS DOUBLE) * 90 / units_sold END AS days_left
FROM sold LEFT JOIN stocks ON stocks.product_id = sold.product_id AND place = 1
