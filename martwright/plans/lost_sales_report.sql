SELECT reason, count(*) AS rows, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_price FROM (
  SELECT CASE WHEN store_name IS NULL THEN 'null_store_name' WHEN supplier_name IS NULL THEN 'null_supplier_name'
              WHEN (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL THEN 'bad_sale_date' END AS reason, sale_total_price FROM mock_data)
WHERE reason IS NOT NULL GROUP BY reason
