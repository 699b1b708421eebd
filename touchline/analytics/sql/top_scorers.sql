WITH totals AS (
    SELECT tournament_id, match_season_year, player_id, max(player_name) AS player_name,
           count(*) AS goals, count(*) FILTER (event_detail = 'Penalty') AS penalties,
           count(DISTINCT match_id) AS scoring_matches
    FROM ${match_events}
    WHERE is_scored AND player_id <> '0'
      AND tournament_id IS NOT NULL AND match_season_year IS NOT NULL
    GROUP BY tournament_id, match_season_year, player_id
)
SELECT *, (rank() OVER (PARTITION BY tournament_id, match_season_year ORDER BY goals DESC))::INT
           AS scorer_rank
FROM totals
QUALIFY scorer_rank <= 10
