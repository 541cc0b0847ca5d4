WITH customer_base AS (
  SELECT id AS customer_id, first_name, last_name, country,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS total_spent,
         CASE WHEN count(total_price) > 0 THEN CAST(CAST(sign(CAST(sum(total_price) * 100 AS HUGEINT)) * ((abs(CAST(sum(total_price) * 100 AS HUGEINT)) * 20000 + count(total_price)) // (2 * count(total_price))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_check,
         count(*) AS purchase_count
  FROM (SELECT c.id, c.first_name, c.last_name, c.country, f.total_price
        FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customer_id = c.id)
  GROUP BY id, first_name, last_name, country) SELECT country, count(*) AS customer_count, CAST(sum(total_spent) AS DECIMAL(30,2)) AS total_revenue FROM customer_base GROUP BY country ORDER BY total_revenue DESC NULLS LAST, country NULLS LAST
