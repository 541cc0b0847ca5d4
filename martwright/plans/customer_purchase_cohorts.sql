WITH customer_months AS (
  SELECT f.customer_id, d.year * 12 + d.month - 1 AS m,
    SUM(f.total_price) AS revenue, COUNT(*) AS sales
  FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id
  WHERE f.customer_id IS NOT NULL AND d.year IS NOT NULL AND d.month IS NOT NULL
  GROUP BY f.customer_id, d.year * 12 + d.month - 1
),
firsts AS (
  SELECT customer_id, MIN(m) AS first_m FROM customer_months GROUP BY customer_id
),
sizes AS (
  SELECT first_m, COUNT(*) AS cohort_size FROM firsts GROUP BY first_m
),
cells AS (
  SELECT first_m, m - first_m AS k, COUNT(*) AS active_customers,
    SUM(revenue) AS revenue, SUM(sales) AS sales
  FROM customer_months JOIN firsts USING (customer_id)
  GROUP BY first_m, m - first_m
)
SELECT CAST(FLOOR(first_m / 12) AS INTEGER) AS cohort_year,
  CAST(first_m % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(k AS INTEGER) AS months_since_first,
  active_customers,
  CAST(revenue AS DECIMAL(20,2)) AS revenue,
  sales,
  cohort_size,
  CAST(active_customers AS DOUBLE) / cohort_size AS retention
FROM cells JOIN sizes USING (first_m)
