WITH supplier_base AS (
  SELECT id AS supplier_id, supplier_name, supplier_country,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN count(price) > 0 THEN CAST(CAST(sign(CAST(sum(price) * 100 AS HUGEINT)) * ((abs(CAST(sum(price) * 100 AS HUGEINT)) * 20000 + count(price)) // (2 * count(price))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_product_price,
         count(*) AS order_count
  FROM (SELECT s.id, s.supplier_name, s.country AS supplier_country, f.total_price, p.price
        FROM wh_fact_sales f JOIN wh_dim_supplier s ON f.supplier_id = s.id
        JOIN wh_dim_product p ON f.product_id = p.id)
  GROUP BY id, supplier_name, supplier_country)
SELECT supplier_id, supplier_name, supplier_country, total_revenue, avg_product_price, order_count,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CAST(CASE WHEN rank() OVER (ORDER BY total_revenue DESC NULLS LAST) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_top5,
  CAST(sum(total_revenue) OVER (PARTITION BY supplier_country) AS DECIMAL(30,2)) AS country_revenue
FROM supplier_base ORDER BY total_revenue DESC NULLS LAST, supplier_id
