SELECT sale_date, count(*) AS rows FROM mock_data WHERE (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL GROUP BY sale_date
