WITH m AS (SELECT DISTINCT d.year, d.month FROM wh_fact_sales f JOIN wh_dim_date d ON f.date_id = d.id WHERE d.year IS NOT NULL),
span AS (SELECT min(make_date(year, month, 1)) AS lo, max(make_date(year, month, 1)) AS hi FROM m),
cal AS (SELECT CAST(year(x) AS INTEGER) AS year, CAST(month(x) AS INTEGER) AS month
        FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS x FROM span))
SELECT year, month FROM (SELECT * FROM cal EXCEPT SELECT * FROM m) ORDER BY year, month
