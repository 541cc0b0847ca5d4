WITH bought AS (SELECT DISTINCT customer_id, product_id FROM wh_fact_sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
baskets AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
products AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers, pa.customers AS customers_a, pb.customers AS customers_b,
       CAST(count(*) AS DOUBLE) * any_value(n) / (CAST(pa.customers AS DOUBLE) * pb.customers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN products pa ON pa.product_id = a.product_id JOIN products pb ON pb.product_id = b.product_id, baskets
GROUP BY a.product_id, b.product_id, pa.customers, pb.customers HAVING 100 * count(*) >= any_value(n)
