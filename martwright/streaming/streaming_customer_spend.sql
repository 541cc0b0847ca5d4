SELECT customer_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_spent, count(*) AS purchase_count, count(total_price) AS priced_count FROM wh_fact_sales GROUP BY customer_id
