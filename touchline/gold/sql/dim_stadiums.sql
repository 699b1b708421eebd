SELECT DISTINCT md5(stadium_id::VARCHAR) AS stadium_sk, * EXCLUDE (stadium_sk) FROM silver_stadiums
