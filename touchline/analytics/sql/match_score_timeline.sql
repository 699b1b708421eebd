WITH replayed AS (
    SELECT event_sk, match_id, (row_number() OVER w)::INT AS goal_no, match_minute_abs, side,
           (count(*) FILTER (side = 'home') OVER w)::INT AS home_score,
           (count(*) FILTER (side = 'away') OVER w)::INT AS away_score
    FROM ${match_events}
    WHERE is_goal AND side IS NOT NULL
    WINDOW w AS (PARTITION BY match_id ORDER BY match_minute_abs NULLS LAST, event_sk)
)
SELECT * EXCLUDE (lead_before),
       CASE WHEN lead_before = 0 THEN 'takes_lead' WHEN lead_before = -1 THEN 'equalises'
            WHEN lead_before > 0 THEN 'extends_lead' ELSE 'cuts_deficit' END AS effect
FROM (SELECT *, (home_score - away_score) * if(side = 'home', 1, -1) - 1 AS lead_before
      FROM replayed)
