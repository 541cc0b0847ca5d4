SELECT sale_customer_id, sale_product_id, sale_date, product_price, sale_quantity, sale_total_price,
  CAST(product_price * sale_quantity AS DECIMAL(21,2)) AS expected_total,
  CAST(sale_total_price - product_price * sale_quantity AS DECIMAL(22,2)) AS difference
FROM mock_data
WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
  AND sale_total_price <> product_price * sale_quantity
