-- Expects "results".
SELECT tournament_id, match_season_year, team_id, count(*) AS matches_played,
       count(*) FILTER (points = 3) AS wins, count(*) FILTER (points = 1) AS draws,
       count(*) FILTER (points = 0) AS losses, sum(scored)::BIGINT AS total_goals_scored,
       sum(conceded)::BIGINT AS total_goals_conceded,
       (sum(scored) - sum(conceded))::BIGINT AS goal_difference,
       sum(points)::BIGINT AS total_points,
       (rank() OVER (
           PARTITION BY tournament_id, match_season_year
           ORDER BY sum(points) DESC, count(*) FILTER (points = 3) DESC,
                    sum(scored) - sum(conceded) DESC, sum(scored) DESC)
       )::INT AS championship_position
FROM results
GROUP BY tournament_id, match_season_year, team_id
