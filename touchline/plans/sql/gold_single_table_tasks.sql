WITH loaded AS (
    WITH events AS (
        SELECT * FROM event_updates
        WHERE event_sk IS NOT NULL AND ingestion_date > ${high_water_mark}
        QUALIFY row_number() OVER (PARTITION BY event_sk ORDER BY ingestion_date DESC) = 1
    ), matches AS (FROM silver_matches)
    FROM ${keyed_events}
), early_events AS (
    FROM loaded UNION ALL FROM ${fact_events} stored ANTI JOIN loaded USING (event_src_id)
), spans(first_task, last_task, table_name, key, is_undated) AS (
    SELECT 1, 6, 'fact_events', event_sk, match_date IS NULL FROM early_events
    UNION ALL SELECT 1, 6, 'dim_teams', team_sk, NULL FROM ${dim_teams}
    UNION ALL SELECT 1, 6, 'dim_stadiums', stadium_sk, NULL FROM ${dim_stadiums}
    UNION ALL SELECT 1, 6, 'dim_tournaments', tournament_sk, NULL FROM ${dim_tournaments}
    UNION ALL SELECT 1, 2, 'fact_matches', match_sk, match_date IS NULL FROM ${fact_matches}
    UNION ALL SELECT 3, 6, 'fact_matches', match_sk, match_date IS NULL FROM ${fact_matches_merge}
    UNION ALL SELECT 1, 3, 'dim_players', player_sk, NULL FROM ${dim_players}
    UNION ALL SELECT 4, 6, 'dim_players', player_sk, NULL FROM ${updated_players}
    UNION ALL SELECT 1, 4, 'league_table', team_fk, NULL FROM ${league_table}
    UNION ALL SELECT 5, 6, 'league_table', team_fk, NULL FROM ${updated_league_table}
), cells AS (
    SELECT unnest(generate_series(first_task, last_task)) AS task_no, * FROM spans
), links AS (
    SELECT task_no, unnest(['fact_matches', 'dim_teams', 'dim_players', 'dim_players']) AS table_name,
           unnest([match_sk, team_sk, player_sk, assist_player_sk]) AS key
    FROM (SELECT unnest([2, 6]) AS task_no, * FROM early_events)
), orphans AS (
    SELECT task_no AS tested_in, table_name = 'dim_players' AS is_warning
    FROM links ANTI JOIN cells USING (task_no, table_name, key)
    WHERE key IS NOT NULL
), gaps AS (
    SELECT 5 * count(*) - count(match_sk) - count(team_sk) - count(match_src_id)
           - count(match_minute_abs) - count(extra_time)
    FROM early_events
), states AS (
    SELECT task_no::INT AS task_no, table_name, count(first_task) AS row_count,
           coalesce(sum(('0x' || key[1:6])::BIGINT), 0)::BIGINT AS key_checksum,
           if(table_name LIKE 'fact%', count(*) FILTER (is_undated), NULL) AS undated_rows
    FROM (SELECT unnest(generate_series(1, 6)) AS task_no, table_name FROM ${gold_table_names})
    LEFT JOIN cells USING (task_no, table_name)
    GROUP BY task_no, table_name
), tests AS (
    SELECT task_no, 'fact_events' AS table_name,
           (FROM gaps) + (SELECT count(*) FROM orphans WHERE tested_in = task_no AND NOT is_warning)
               AS error_failures,
           (SELECT count(*) FROM orphans WHERE tested_in = task_no AND is_warning) AS warn_failures
    FROM (VALUES (2), (6)) tested(task_no)
)
FROM states LEFT JOIN tests USING (task_no, table_name)
