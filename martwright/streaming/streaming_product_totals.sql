SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue, count(*) AS rows FROM wh_fact_sales GROUP BY product_id
