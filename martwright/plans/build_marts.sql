WITH product_base AS (
  SELECT p.id AS product_id, p.name, p.category, p.rating, p.reviews,
         CAST(s.q AS BIGINT) AS total_quantity, CAST(s.r AS DECIMAL(20,2)) AS total_revenue
  FROM wh_dim_product p LEFT JOIN (
    SELECT product_id, sum(quantity) AS q, sum(total_price) AS r
    FROM wh_fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) s ON p.id = s.product_id), customer_base AS (
  SELECT id AS customer_id, first_name, last_name, country,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS total_spent,
         CASE WHEN count(total_price) > 0 THEN CAST(CAST(sign(CAST(sum(total_price) * 100 AS HUGEINT)) * ((abs(CAST(sum(total_price) * 100 AS HUGEINT)) * 20000 + count(total_price)) // (2 * count(total_price))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_check,
         count(*) AS purchase_count
  FROM (SELECT c.id, c.first_name, c.last_name, c.country, f.total_price
        FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customer_id = c.id)
  GROUP BY id, first_name, last_name, country), time_base AS (
  SELECT year, month, quarter, CAST(sum(total_price) AS DECIMAL(20,2)) AS monthly_revenue,
         CASE WHEN count(quantity) > 0 THEN CAST(sum(quantity) AS DOUBLE) / count(quantity) END AS avg_order_size,
         count(*) AS order_count
  FROM (SELECT d.year, d.month, d.quarter, f.total_price, f.quantity
        FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id)
  GROUP BY year, month, quarter), store_base AS (
  SELECT id AS store_id, store_name, city, country,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN count(total_price) > 0 THEN CAST(CAST(sign(CAST(sum(total_price) * 100 AS HUGEINT)) * ((abs(CAST(sum(total_price) * 100 AS HUGEINT)) * 20000 + count(total_price)) // (2 * count(total_price))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_check,
         count(*) AS order_count
  FROM (SELECT s.id, s.store_name, s.city, s.country, f.total_price
        FROM wh_fact_sales f JOIN wh_dim_store s ON f.store_id = s.id)
  GROUP BY id, store_name, city, country), supplier_base AS (
  SELECT id AS supplier_id, supplier_name, supplier_country,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN count(price) > 0 THEN CAST(CAST(sign(CAST(sum(price) * 100 AS HUGEINT)) * ((abs(CAST(sum(price) * 100 AS HUGEINT)) * 20000 + count(price)) // (2 * count(price))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_product_price,
         count(*) AS order_count
  FROM (SELECT s.id, s.supplier_name, s.country AS supplier_country, f.total_price, p.price
        FROM wh_fact_sales f JOIN wh_dim_supplier s ON f.supplier_id = s.id
        JOIN wh_dim_product p ON f.product_id = p.id)
  GROUP BY id, supplier_name, supplier_country)
SELECT 'dm_product_sales' AS table_name, (SELECT count(*) FROM product_base) AS row_count
UNION ALL SELECT 'dm_customer_sales', (SELECT count(*) FROM customer_base)
UNION ALL SELECT 'dm_time_sales', (SELECT count(*) FROM time_base)
UNION ALL SELECT 'dm_store_sales', (SELECT count(*) FROM store_base)
UNION ALL SELECT 'dm_supplier_sales', (SELECT count(*) FROM supplier_base)
UNION ALL SELECT 'dm_product_quality', (SELECT count(*) FROM wh_dim_product)
