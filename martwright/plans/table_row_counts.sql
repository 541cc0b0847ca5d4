SELECT 'mock_data' AS table_name, count(*) AS row_count FROM mock_data
UNION ALL SELECT 'wh_dim_customer' AS table_name, count(*) AS row_count FROM wh_dim_customer
UNION ALL SELECT 'wh_dim_seller' AS table_name, count(*) AS row_count FROM wh_dim_seller
UNION ALL SELECT 'wh_dim_product' AS table_name, count(*) AS row_count FROM wh_dim_product
UNION ALL SELECT 'wh_dim_store' AS table_name, count(*) AS row_count FROM wh_dim_store
UNION ALL SELECT 'wh_dim_supplier' AS table_name, count(*) AS row_count FROM wh_dim_supplier
UNION ALL SELECT 'wh_dim_date' AS table_name, count(*) AS row_count FROM wh_dim_date
UNION ALL SELECT 'wh_fact_sales' AS table_name, count(*) AS row_count FROM wh_fact_sales
