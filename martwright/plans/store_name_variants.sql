SELECT 'store' AS kind, folded, count(*) AS variants, CAST(sum(r) AS BIGINT) AS rows FROM (SELECT lower(replace(regexp_replace(regexp_replace(n, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '&', 'and')) AS folded, r FROM (SELECT store_name AS n, count(*) AS r FROM mock_data WHERE store_name IS NOT NULL GROUP BY store_name)) GROUP BY folded HAVING count(*) >= 2
UNION ALL SELECT 'supplier' AS kind, folded, count(*) AS variants, CAST(sum(r) AS BIGINT) AS rows FROM (SELECT lower(replace(regexp_replace(regexp_replace(n, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '&', 'and')) AS folded, r FROM (SELECT supplier_name AS n, count(*) AS r FROM mock_data WHERE supplier_name IS NOT NULL GROUP BY supplier_name)) GROUP BY folded HAVING count(*) >= 2
