-- Each event once, with its match if there is one.
SELECT e.*, m.* RENAME (ingestion_date AS match_ingestion_date),
       coalesce(event_type = 'Goal' AND coalesce(event_detail, '') <> 'Missed Penalty', false)
           AS is_goal,
       is_goal AND coalesce(event_detail, '') <> 'Own Goal' AS is_scored,
       CASE WHEN team_id = home_team_id THEN 'home'
           WHEN team_id = away_team_id THEN 'away' END AS side
FROM (SELECT DISTINCT * FROM silver_events) e
LEFT JOIN silver_matches m ON m.match_id = e.match_src_id
