SELECT *, count(*) AS copies FROM mock_data GROUP BY ALL HAVING count(*) >= 2
