WITH unchanged AS (
    SELECT 'dim_teams' AS table_name, coalesce(team_sk, '') AS id, to_json(t) AS content
    FROM ${dim_teams} t
    UNION ALL SELECT 'dim_stadiums', coalesce(stadium_sk, ''), to_json(t) FROM ${dim_stadiums} t
    UNION ALL SELECT 'dim_tournaments', tournament_sk, to_json(t) FROM ${dim_tournaments} t
), day1 AS (
    FROM unchanged
    UNION ALL SELECT 'dim_players', player_sk, to_json(t) FROM ${dim_players} t
    UNION ALL SELECT 'fact_matches', match_sk, to_json(t) FROM ${fact_matches} t
    UNION ALL SELECT 'fact_events', event_sk, to_json(t) FROM ${fact_events} t
    UNION ALL SELECT 'league_table', concat(tournament_sk, team_fk), to_json(t)
    FROM ${league_table} t
), day2 AS (
    FROM unchanged
    UNION ALL SELECT 'dim_players', player_sk, to_json(t)
    FROM (WITH events AS (FROM silver_events UNION ALL FROM event_updates) FROM ${player_members}) t
    UNION ALL SELECT 'fact_matches', match_sk, to_json(t) FROM ${fact_matches_merge} t
    UNION ALL SELECT 'fact_events', event_sk, to_json(t) FROM ${fact_events_incremental} t
    UNION ALL SELECT 'league_table', concat(tournament_sk, team_fk), to_json(t)
    FROM (WITH matches AS ${merged_matches} FROM ${described_standings}) t
)
SELECT table_name, count(day1.id) AS rows_day1, count(day2.id) AS rows_day2,
       count(day2.id) FILTER (day1.id IS NULL) AS rows_added,
       count(day1.id) FILTER (day2.id IS NULL) AS rows_removed,
       count(*) FILTER (day1.content::VARCHAR <> day2.content::VARCHAR) AS rows_changed
FROM ${gold_table_names}
LEFT JOIN (day1 FULL JOIN day2 USING (table_name, id)) USING (table_name)
GROUP BY table_name
