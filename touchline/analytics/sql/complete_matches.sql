SELECT * FROM silver_matches
WHERE is_finished AND home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
