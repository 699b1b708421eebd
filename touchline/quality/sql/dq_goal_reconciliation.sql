SELECT match_id, home_team_goals, away_team_goals,
       count(*) FILTER (is_goal AND side = 'home') AS home_event_goals,
       count(*) FILTER (is_goal AND side = 'away') AS away_event_goals,
       count(*) FILTER (is_goal AND side IS NULL) AS unassigned_goals,
       if(count(event_sk) = 0, 'no_events', 'mismatch') AS issue
FROM silver_matches
LEFT JOIN (SELECT event_sk, match_id, is_goal, side FROM ${match_events}) USING (match_id)
WHERE is_finished AND home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
GROUP BY match_id, home_team_goals, away_team_goals
HAVING home_event_goals <> home_team_goals OR away_event_goals <> away_team_goals
    OR unassigned_goals > 0
