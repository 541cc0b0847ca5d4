SELECT 'customer_id' AS fk_column, CAST(customer_id AS BIGINT) AS value, count(*) AS rows FROM wh_fact_sales f WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_customer x WHERE x.id = f.customer_id) GROUP BY customer_id
UNION ALL SELECT 'seller_id' AS fk_column, CAST(seller_id AS BIGINT) AS value, count(*) AS rows FROM wh_fact_sales f WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_seller x WHERE x.id = f.seller_id) GROUP BY seller_id
UNION ALL SELECT 'product_id' AS fk_column, CAST(product_id AS BIGINT) AS value, count(*) AS rows FROM wh_fact_sales f WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_product x WHERE x.id = f.product_id) GROUP BY product_id
UNION ALL SELECT 'store_id' AS fk_column, CAST(store_id AS BIGINT) AS value, count(*) AS rows FROM wh_fact_sales f WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_store x WHERE x.id = f.store_id) GROUP BY store_id
UNION ALL SELECT 'supplier_id' AS fk_column, CAST(supplier_id AS BIGINT) AS value, count(*) AS rows FROM wh_fact_sales f WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_supplier x WHERE x.id = f.supplier_id) GROUP BY supplier_id
UNION ALL SELECT 'date_id' AS fk_column, CAST(date_id AS BIGINT) AS value, count(*) AS rows FROM wh_fact_sales f WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_date x WHERE x.id = f.date_id) GROUP BY date_id
