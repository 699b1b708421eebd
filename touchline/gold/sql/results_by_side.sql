-- Expects "matches".
SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS points,
       CASE points WHEN 3 THEN 'V' WHEN 1 THEN 'E' ELSE 'D' END AS letter
FROM (
    SELECT *, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           home_team_goals AS scored, away_team_goals AS conceded
    FROM matches
    UNION ALL
    SELECT *, 'away', away_team_id, home_team_id, away_team_goals, home_team_goals FROM matches
)
