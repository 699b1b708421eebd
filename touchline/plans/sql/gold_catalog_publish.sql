WITH cells(stages, table_name, key, value) AS (
    SELECT [1, 2], 'dim_teams', team_sk, founded_year::BIGINT FROM ${dim_teams}
    UNION ALL SELECT [1, 2], 'dim_stadiums', stadium_sk, stadium_capacity FROM ${dim_stadiums}
    UNION ALL SELECT [1, 2], 'dim_tournaments', tournament_sk, season_year FROM ${dim_tournaments}
    UNION ALL SELECT [1], 'dim_players', player_sk, player_age FROM ${dim_players}
    UNION ALL SELECT [1], 'fact_matches', match_sk, home_team_goals FROM ${fact_matches}
    UNION ALL SELECT [1], 'fact_events', event_sk, match_minute_abs FROM ${fact_events}
    UNION ALL SELECT [1], 'league_table', team_fk, total_points FROM ${league_table}
    UNION ALL SELECT [2], 'dim_players', player_sk, player_age FROM ${updated_players}
    UNION ALL SELECT [2], 'fact_matches', match_sk, home_team_goals FROM ${fact_matches_merge}
    UNION ALL SELECT [2], 'fact_events', event_sk, match_minute_abs FROM ${fact_events_incremental}
    UNION ALL SELECT [2], 'league_table', team_fk, total_points FROM ${updated_league_table}
)
SELECT stage, table_name, count(stages) AS row_count, count(stages) - count(key) AS null_keys,
       coalesce(sum(('0x' || key[1:6])::BIGINT), 0)::BIGINT AS key_checksum,
       coalesce(sum(value), 0)::BIGINT AS value_total
FROM (SELECT unnest([1, 2]) AS stage, table_name FROM ${gold_table_names})
LEFT JOIN (SELECT unnest(stages) AS stage, * FROM cells) USING (stage, table_name)
GROUP BY ALL
