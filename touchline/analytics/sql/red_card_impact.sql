WITH moments AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY match_minute_abs, event_sk) AS n
    FROM ${match_events}
    WHERE is_finished AND side IS NOT NULL AND match_minute_abs IS NOT NULL
), red AS (
    FROM moments
    WHERE event_type = 'Card' AND event_detail = 'Red Card'
    QUALIFY n = min(n) OVER (PARTITION BY match_id)
)
SELECT red.match_id, red.side, red.team_id, red.match_minute_abs AS red_minute,
       count(*) FILTER (g.side = red.side AND g.n < red.n) AS scored_before,
       count(*) FILTER (g.side <> red.side AND g.n < red.n) AS conceded_before,
       count(*) FILTER (g.side = red.side AND g.n > red.n) AS scored_after,
       count(*) FILTER (g.side <> red.side AND g.n > red.n) AS conceded_after
FROM red LEFT JOIN moments g ON g.match_id = red.match_id AND g.is_goal
GROUP BY ALL
