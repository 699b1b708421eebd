WITH chosen AS (
    SELECT match_id, md5(match_id::VARCHAR) AS match_sk, tournament_id, match_season_year,
           count(*) OVER edition AS edition_matches
    FROM silver_matches
    WINDOW edition AS (PARTITION BY tournament_id, match_season_year)
    QUALIFY row_number() OVER (edition ORDER BY md5(match_id::VARCHAR))
            <= ceil(count(*) OVER edition / 10)
), mentions AS (
    SELECT match_src_id, event_sk, unnest([player_id, assist_player_id]) AS person
    FROM silver_events
), carried AS (
    SELECT player_src_id FROM ${dim_players}
    EXCEPT SELECT player_id FROM silver_players
    EXCEPT SELECT player_id FROM silver_events JOIN chosen ON match_src_id = match_id
)
SELECT chosen.*, count(DISTINCT event_sk) AS event_count,
       count(DISTINCT player_id) AS registered_players,
       count(DISTINCT player_src_id) AS carried_placeholders
FROM chosen
LEFT JOIN mentions ON match_src_id = match_id
LEFT JOIN (SELECT DISTINCT player_id FROM silver_players) ON player_id = person
LEFT JOIN carried ON player_src_id = person
GROUP BY ALL
