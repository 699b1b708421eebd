WITH moments AS (
    FROM ${match_events}
    WHERE team_id IS NOT NULL AND match_minute_abs IS NOT NULL AND match_season_year IS NOT NULL
      AND (event_type = 'Subst' OR is_scored)
), waits AS (
    SELECT *, match_minute_abs - (
        SELECT min(s.match_minute_abs) FROM moments s
        WHERE g.is_scored AND g.player_id <> '0' AND s.event_type = 'Subst'
          AND s.assist_player_id = g.player_id AND s.team_id = g.team_id AND s.match_id = g.match_id
          AND s.match_minute_abs <= g.match_minute_abs) AS wait
    FROM moments g
)
SELECT team_id, match_season_year, count(*) FILTER (event_type = 'Subst') AS substitutions,
       count(*) FILTER (is_scored) AS goals, count(wait) AS bench_goals,
       avg(wait) AS avg_minutes_to_goal
FROM waits
GROUP BY ALL
