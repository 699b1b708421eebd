WITH ranked AS ${known_standings}
SELECT c.tournament_id, c.match_season_year, c.team_id, team_name, c.total_points, c.wins,
       c.total_goals_scored, c.total_points - max(other.total_points) AS lead_points,
       count(*) FILTER (other.championship_position = 1) > 0 AS is_shared
FROM ranked c
LEFT JOIN ranked other
       ON other.tournament_id = c.tournament_id AND other.match_season_year = c.match_season_year
      AND other.team_id <> c.team_id
LEFT JOIN ${dim_teams} t ON t.team_id = c.team_id
WHERE c.championship_position = 1
GROUP BY 1, 2, 3, 4, 5, 6, 7
