WITH players AS ${dim_players},
orphans AS (
    SELECT 'silver_events' AS table_name, 'match_src_id' AS column_name,
           match_src_id::VARCHAR AS missing_value
    FROM silver_events ANTI JOIN silver_matches ON match_id = match_src_id
    UNION ALL SELECT 'silver_events', 'team_id', team_id::VARCHAR
    FROM silver_events ANTI JOIN silver_teams USING (team_id)
    UNION ALL SELECT 'silver_events', 'player_id', player_id
    FROM silver_events ANTI JOIN players ON player_src_id = player_id
    UNION ALL SELECT 'silver_events', 'assist_player_id', assist_player_id
    FROM silver_events ANTI JOIN players ON player_src_id = assist_player_id
    UNION ALL SELECT 'silver_matches', 'home_team_id', home_team_id::VARCHAR
    FROM silver_matches ANTI JOIN silver_teams ON team_id = home_team_id
    UNION ALL SELECT 'silver_matches', 'away_team_id', away_team_id::VARCHAR
    FROM silver_matches ANTI JOIN silver_teams ON team_id = away_team_id
    UNION ALL SELECT 'silver_matches', 'venue_id', venue_id::VARCHAR
    FROM silver_matches ANTI JOIN silver_stadiums ON stadium_id = venue_id
)
SELECT *, count(*) AS row_count,
       if(column_name IN ('match_src_id', 'team_id'), 'error', 'warn') AS severity
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
