WITH players AS ${dim_players},
keys AS (
    SELECT 'dim_teams' AS table_name, ['team_sk'] AS names, count(*) - count(team_id) AS nulls,
           (SELECT count(team_id)
            FROM (SELECT team_id FROM silver_teams GROUP BY 1 HAVING count(*) > 1))
               AS repeated
    FROM silver_teams
    UNION ALL
    SELECT 'dim_stadiums', ['stadium_sk', 'stadium_id'], count(*) - count(stadium_id),
           (SELECT count(stadium_id)
            FROM (SELECT stadium_id FROM silver_stadiums GROUP BY 1 HAVING count(*) > 1))
    FROM silver_stadiums
    UNION ALL
    SELECT 'dim_tournaments', ['tournament_sk'], 0, count(*)
    FROM (SELECT 1 FROM silver_tournaments GROUP BY tournament_id, season_year HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_players', ['player_sk', 'player_src_id'], count(*) - count(player_sk),
           count(player_sk) - count(DISTINCT player_sk)
    FROM players
    UNION ALL
    SELECT 'fact_matches', ['match_sk'], count(*) - count(match_id),
           count(match_id) - count(DISTINCT match_id)
    FROM silver_matches
    UNION ALL
    SELECT 'fact_events', ['event_sk'], count(*) - count(event_sk),
           (SELECT count(*)
            FROM (SELECT 1 FROM silver_events GROUP BY event_sk HAVING count(*) > 1))
    FROM silver_events
), counts AS (
    SELECT table_name, unnest(names) AS column_name, 'not_null' AS test_name, nulls AS failures
    FROM keys
    UNION ALL SELECT table_name, unnest(names), 'unique', repeated FROM keys
    UNION ALL
    SELECT 'fact_matches', unnest(['home_team_sk', 'match_season_year']), 'not_null',
           count(*) - unnest([count(home_team_id), count(match_season_year)])
    FROM silver_matches
    UNION ALL
    SELECT 'fact_matches', 'match_season_year', 'accepted_values', count(DISTINCT match_season_year)
    FROM silver_matches WHERE match_season_year NOT BETWEEN 2010 AND 2024
    UNION ALL
    SELECT 'fact_events',
           unnest(['match_sk', 'team_sk', 'match_src_id', 'match_minute_abs', 'extra_time']),
           'not_null',
           count(*) - unnest([count(match_src_id), count(team_id), count(match_src_id),
                              count(match_minute_abs), count(extra_time)])
    FROM silver_events
    UNION ALL
    SELECT 'fact_events', 'match_sk', 'relationships', count(match_src_id)
    FROM silver_events ANTI JOIN silver_matches ON match_id = match_src_id
    UNION ALL
    SELECT 'fact_events', 'team_sk', 'relationships', count(team_id)
    FROM silver_events ANTI JOIN silver_teams USING (team_id)
    UNION ALL
    SELECT 'fact_events', 'player_sk', 'relationships', count(player_id)
    FROM silver_events ANTI JOIN players ON player_src_id = player_id
    UNION ALL
    SELECT 'fact_events', 'assist_player_sk', 'relationships', count(assist_player_id)
    FROM silver_events ANTI JOIN players ON player_src_id = assist_player_id
)
SELECT table_name, column_name, test_name,
       if(test_name = 'relationships' AND column_name LIKE '%player_sk', 'warn', 'error')
           AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM counts
