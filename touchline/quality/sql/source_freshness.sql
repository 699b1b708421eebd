WITH loads AS (
    SELECT 'silver_teams' AS table_name, list(ingestion_date) AS times FROM silver_teams
    UNION ALL SELECT 'silver_stadiums', list(ingestion_date) FROM silver_stadiums
    UNION ALL SELECT 'silver_players', list(ingestion_date) FROM silver_players
    UNION ALL SELECT 'silver_matches', list(ingestion_date) FROM silver_matches
    UNION ALL SELECT 'silver_events', list(ingestion_date) FROM silver_events
), marks AS (
    SELECT table_name, coalesce(times, []) AS times, list_max(times) AS latest_load FROM loads
)
SELECT table_name, len(times) AS row_count, len(times) - list_count(times) AS undated_rows,
       list_unique(times)::BIGINT AS load_count, latest_load,
       len([t FOR t IN times IF t = latest_load]) AS latest_load_rows,
       CASE WHEN table_name IN ('silver_teams', 'silver_stadiums') THEN 720
            WHEN table_name = 'silver_players' THEN 168 ELSE 24 END AS interval_hours,
       epoch(max(latest_load) OVER () - latest_load) / 3600 AS hours_behind,
       CASE WHEN hours_behind <= interval_hours THEN 'pass'
            WHEN hours_behind <= 3 * interval_hours THEN 'warn' ELSE 'error' END AS status
FROM marks
