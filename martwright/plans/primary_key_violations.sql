SELECT 'wh_dim_customer' AS table_name, CAST(id AS BIGINT) AS id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences FROM wh_dim_customer GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dim_seller' AS table_name, CAST(id AS BIGINT) AS id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences FROM wh_dim_seller GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dim_product' AS table_name, CAST(id AS BIGINT) AS id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences FROM wh_dim_product GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dim_store' AS table_name, CAST(id AS BIGINT) AS id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences FROM wh_dim_store GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dim_supplier' AS table_name, CAST(id AS BIGINT) AS id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences FROM wh_dim_supplier GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_dim_date' AS table_name, CAST(id AS BIGINT) AS id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences FROM wh_dim_date GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'wh_fact_sales' AS table_name, CAST(id AS BIGINT) AS id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences FROM wh_fact_sales GROUP BY id HAVING id IS NULL OR count(*) > 1
