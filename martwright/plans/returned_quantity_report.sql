SELECT sale_product_id AS product_id,
  COUNT(*) AS sales,
  COUNT(*) FILTER (WHERE sale_quantity = 0 AND COALESCE(sale_total_price, 0) <> 0) AS zero_quantity_priced,
  COUNT(*) FILTER (WHERE sale_quantity = 0 AND COALESCE(sale_total_price, 0) = 0) AS zero_quantity_unpriced,
  COUNT(*) FILTER (WHERE sale_quantity > 0 AND COALESCE(sale_total_price, 0) = 0) AS unpriced_with_quantity,
  COUNT(*) FILTER (WHERE sale_quantity < 0) AS negative_quantity,
  CAST(COALESCE(SUM(sale_total_price) FILTER (WHERE sale_quantity = 0), 0) AS DECIMAL(20,2)) AS zero_quantity_revenue
FROM mock_data
GROUP BY sale_product_id
HAVING COUNT(*) FILTER (WHERE sale_quantity = 0 OR sale_quantity < 0
                          OR (sale_quantity > 0 AND COALESCE(sale_total_price, 0) = 0)) > 0
