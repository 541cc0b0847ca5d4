WITH days AS (
  SELECT id, MAX("date") AS day FROM wh_dim_date GROUP BY id
),
customers AS (
  SELECT f.customer_id, MAX(d.day) AS last_day, COUNT(*) AS purchase_count, SUM(f.total_price) AS total_spent
  FROM wh_fact_sales f LEFT JOIN days d ON f.date_id = d.id
  WHERE f.customer_id IN (SELECT id FROM wh_dim_customer WHERE id IS NOT NULL)
  GROUP BY f.customer_id
),
ranked AS (
  SELECT *, (SELECT MAX(last_day) FROM customers) - last_day AS recency_days, COUNT(*) OVER () AS n,
    RANK() OVER (ORDER BY last_day DESC NULLS LAST) AS r,
    RANK() OVER (ORDER BY purchase_count DESC) AS f,
    RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS m
  FROM customers
),
scored AS (
  SELECT *, (5 * (n - r + 1) + n - 1) // n AS rs, (5 * (n - f + 1) + n - 1) // n AS fs,
    (5 * (n - m + 1) + n - 1) // n AS ms
  FROM ranked
)
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(recency_days AS INTEGER) AS recency_days, purchase_count,
  CAST(total_spent AS DECIMAL(20,2)) AS total_spent, CAST(rs AS INTEGER) AS recency_score,
  CAST(fs AS INTEGER) AS frequency_score, CAST(ms AS INTEGER) AS monetary_score,
  CAST(rs AS VARCHAR) || CAST(fs AS VARCHAR) || CAST(ms AS VARCHAR) AS segment
FROM scored
