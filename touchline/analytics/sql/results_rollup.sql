SELECT CASE grouping(country_name, tournament_id, match_season_year)
           WHEN 0 THEN 'season' WHEN 1 THEN 'tournament' WHEN 3 THEN 'country' ELSE 'total'
       END AS grain,
       country_name, tournament_id, match_season_year, count(*) AS match_count,
       count(*) FILTER (home_team_goals > away_team_goals) AS home_wins,
       count(*) FILTER (home_team_goals = away_team_goals) AS draws,
       count(*) FILTER (home_team_goals < away_team_goals) AS away_wins,
       count(*) FILTER (sign(home_team_goals::BIGINT - away_team_goals)
                        * sign(home_team_halftime_goals::BIGINT - away_team_halftime_goals) < 0)
                            AS comebacks,
       avg(home_team_goals::BIGINT + away_team_goals) AS goals_per_match
FROM ${complete_matches}
LEFT JOIN ${dim_tournaments} ON tournament_scr_id = tournament_id
    AND season_year = match_season_year
GROUP BY ROLLUP (country_name, tournament_id, match_season_year)
HAVING count(*) > 0
