SELECT DISTINCT md5(team_id::VARCHAR) AS team_sk, * EXCLUDE (team_sk) FROM silver_teams
