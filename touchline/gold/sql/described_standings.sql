-- Expects "matches".
WITH form AS (
    SELECT tournament_id, match_season_year, team_id,
           right(string_agg(letter, '' ORDER BY match_date NULLS FIRST, match_id, side DESC), 5)
               AS ultimos_5
    FROM ${results_by_side}
    GROUP BY ALL
)
SELECT md5(concat(s.tournament_id, '||', s.match_season_year)) AS tournament_sk,
       s.match_season_year, md5(s.team_id::VARCHAR) AS team_fk, team_name, season_start, season_end,
       is_current_season, matches_played, wins, draws, losses, total_goals_scored,
       total_goals_conceded, goal_difference, total_points, ultimos_5, championship_position
FROM ${standings} s
LEFT JOIN ${dim_teams} t ON t.team_id = s.team_id
LEFT JOIN ${dim_tournaments} e
       ON e.tournament_scr_id IS NOT DISTINCT FROM s.tournament_id
      AND e.season_year = s.match_season_year
LEFT JOIN form f
       ON f.tournament_id IS NOT DISTINCT FROM s.tournament_id
      AND f.match_season_year = s.match_season_year AND f.team_id = s.team_id
