WITH keys AS (
    SELECT 'dim_teams' AS table_name, list(team_sk) AS hashes FROM ${dim_teams}
    UNION ALL SELECT 'dim_stadiums', list(stadium_sk) FROM ${dim_stadiums}
    UNION ALL SELECT 'dim_tournaments', list(tournament_sk) FROM ${dim_tournaments}
    UNION ALL SELECT 'dim_players', list(player_sk) FROM ${dim_players}
    UNION ALL SELECT 'fact_matches', list(match_sk) FROM ${fact_matches}
    UNION ALL SELECT 'fact_events', list(event_sk) FROM ${fact_events}
    UNION ALL SELECT 'league_table', list(team_fk) FROM ${league_table}
)
SELECT table_name, coalesce(len(hashes), 0) AS row_count,
       coalesce(len(hashes) - list_count(hashes), 0) AS null_keys,
       coalesce(list_sum([('0x' || h[1:6])::BIGINT FOR h IN hashes]), 0)::BIGINT AS key_checksum
FROM keys
