WITH checked AS (
    SELECT 'silver_matches' AS table_name, match_id AS row_id,
           concat_ws(',', if(home_team_id IS NULL, 'home_team_id', NULL),
                     if(match_season_year IS NULL, 'match_season_year', NULL)) AS null_columns,
           ingestion_date
    FROM silver_matches
    UNION ALL
    SELECT 'silver_events', event_sk,
           concat_ws(',', if(extra_time IS NULL, 'extra_time', NULL),
                     if(match_minute_abs IS NULL, 'match_minute_abs', NULL),
                     if(match_src_id IS NULL, 'match_src_id', NULL),
                     if(team_id IS NULL, 'team_id', NULL)),
           ingestion_date
    FROM silver_events
)
SELECT table_name, row_id, null_columns, count(*) AS copies, ingestion_date
FROM checked
WHERE null_columns <> ''
GROUP BY ALL
