SELECT DISTINCT * FROM mock_data
