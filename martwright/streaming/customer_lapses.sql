WITH sales AS (SELECT f.customer_id, d.date FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id WHERE d.date IS NOT NULL),
days AS (SELECT DISTINCT customer_id, date FROM sales WHERE customer_id IS NOT NULL),
following AS (SELECT customer_id, date, lead(date) OVER (PARTITION BY customer_id ORDER BY date) AS next_date FROM days)
SELECT customer_id, date AS last_purchase, CAST(date + 365 AS DATE) AS lapsed_on, next_date AS returned_on
FROM following
WHERE (next_date IS NULL OR next_date > date + 365) AND date + 365 <= (SELECT max(date) FROM sales)
