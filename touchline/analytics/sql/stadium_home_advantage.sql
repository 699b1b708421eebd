WITH played AS (
    SELECT *, count(home_team_id) OVER (PARTITION BY venue_id, home_team_id) AS hosted
    FROM ${complete_matches}
    WHERE venue_id IS NOT NULL
)
SELECT venue_id, stadium_name, stadium_capacity, stadium_surface, count(*) AS match_count,
       avg((home_team_goals > away_team_goals)::INT) AS home_win_rate,
       avg(home_team_goals::BIGINT - away_team_goals) AS avg_goal_margin,
       avg(home_team_goals::BIGINT + away_team_goals) AS goals_per_match,
       first(home_team_id ORDER BY hosted DESC, home_team_id) AS main_team_id
FROM played LEFT JOIN ${dim_stadiums} ON stadium_id = venue_id
GROUP BY ALL
