SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT sale_customer_id FROM mock_data)) AS row_count
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM (SELECT DISTINCT sale_seller_id FROM mock_data))
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM (SELECT DISTINCT sale_product_id FROM mock_data))
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM (SELECT DISTINCT store_name FROM mock_data))
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM (SELECT DISTINCT supplier_name FROM mock_data))
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END FROM mock_data))
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM mock_data WHERE store_name IS NOT NULL AND supplier_name IS NOT NULL AND CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END IS NOT NULL)
