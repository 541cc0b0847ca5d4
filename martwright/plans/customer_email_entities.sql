WITH RECURSIVE pairs AS (
  SELECT DISTINCT sale_customer_id AS c,
         lower(regexp_replace(customer_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS e
  FROM mock_data WHERE sale_customer_id IS NOT NULL),
edges AS (SELECT DISTINCT a.c AS src, b.c AS dst FROM pairs a JOIN pairs b ON a.e = b.e WHERE a.e IS NOT NULL AND a.e <> ''),
reach(src, dst) AS (
  SELECT DISTINCT c, c FROM pairs
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS customer_id, min(dst) AS entity_id, count(DISTINCT dst) AS entity_size FROM reach GROUP BY src
