SELECT tournament_id, count(DISTINCT match_season_year) AS season_count, count(*) AS table_rows,
       count(DISTINCT team_id) AS team_count,
       count(DISTINCT team_id) FILTER (won) AS champion_count,
       max(total_points) FILTER (won) AS best_champion_points,
       first(match_season_year ORDER BY total_points DESC, match_season_year) FILTER (won)
           AS best_season,
       min(total_points) FILTER (won) AS worst_champion_points,
       first(match_season_year ORDER BY total_points, match_season_year) FILTER (won)
           AS worst_season
FROM (SELECT *, championship_position = 1 AS won FROM ${known_standings})
GROUP BY tournament_id
