WITH keyed AS (
    SELECT 'silver_teams' AS table_name, team_id::VARCHAR AS key_value, to_json(t) AS content
    FROM silver_teams t
    UNION ALL SELECT 'silver_stadiums', stadium_id::VARCHAR, to_json(t) FROM silver_stadiums t
    UNION ALL SELECT 'silver_tournaments', concat(tournament_id, '||', season_year), to_json(t)
    FROM silver_tournaments t
    UNION ALL SELECT 'silver_players', player_id, to_json(t) FROM silver_players t
    UNION ALL SELECT 'silver_matches', match_id::VARCHAR, to_json(t) FROM silver_matches t
    UNION ALL SELECT 'silver_events', event_sk::VARCHAR, to_json(t) FROM silver_events t
    UNION ALL SELECT 'match_updates', match_id::VARCHAR, to_json(t) FROM match_updates t
    UNION ALL SELECT 'event_updates', event_sk::VARCHAR, to_json(t) FROM event_updates t
)
SELECT table_name, key_value, count(*) AS row_count,
       count(DISTINCT content::VARCHAR) AS version_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
