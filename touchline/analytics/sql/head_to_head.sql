WITH meetings AS (
    SELECT match_id, match_date, least(home_team_id, away_team_id) AS team_a,
           greatest(home_team_id, away_team_id) AS team_b,
           if(home_team_id < away_team_id, home_team_goals, away_team_goals) AS a,
           if(home_team_id < away_team_id, away_team_goals, home_team_goals) AS b
    FROM ${complete_matches}
    WHERE home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS meetings, count(*) FILTER (a > b) AS wins_a,
       count(*) FILTER (a < b) AS wins_b, count(*) FILTER (a = b) AS draws,
       sum(a)::BIGINT AS goals_a, sum(b)::BIGINT AS goals_b,
       first(match_id ORDER BY match_date DESC, match_id DESC) AS last_match_id
FROM meetings
GROUP BY team_a, team_b
