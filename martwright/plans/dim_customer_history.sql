WITH sales AS (
  SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
         customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
  FROM mock_data),
days AS (
  SELECT * FROM sales WHERE customer_id IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, age NULLS FIRST,
                             email NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST) = 1),
versions AS (
  SELECT * FROM days
  WINDOW w AS (PARTITION BY customer_id ORDER BY day)
  QUALIFY row_number() OVER w = 1
       OR (first_name, last_name, age, email, country, postal_code) IS DISTINCT FROM
          (lag(first_name) OVER w, lag(last_name) OVER w, lag(age) OVER w, lag(email) OVER w, lag(country) OVER w, lag(postal_code) OVER w))
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, age, email, country, postal_code,
       day AS valid_from, CAST(lead(day) OVER w - 1 AS DATE) AS valid_to
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY day)
