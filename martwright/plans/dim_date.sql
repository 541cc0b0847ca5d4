WITH d AS (SELECT DISTINCT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS date FROM mock_data) SELECT date, CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS INTEGER) AS id, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter FROM d
