WITH matches AS (FROM silver_matches)
SELECT md5(team_id::VARCHAR) AS team_fk, count(*) AS matches_played,
       count(*) FILTER (points = 3) AS wins, count(*) FILTER (points = 1) AS draws,
       count(*) FILTER (points = 0) AS losses, sum(scored)::BIGINT AS total_goals_scored,
       sum(conceded)::BIGINT AS total_goals_conceded,
       (sum(scored) - sum(conceded))::BIGINT AS goal_difference,
       sum(points)::BIGINT AS total_points, team_name
FROM ${results_by_side} LEFT JOIN ${dim_teams} USING (team_id)
GROUP BY team_id, team_name
