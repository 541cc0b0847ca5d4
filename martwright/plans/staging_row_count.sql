SELECT count(*) AS rows FROM mock_data
