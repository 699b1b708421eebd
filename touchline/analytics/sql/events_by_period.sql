WITH totals AS (
    SELECT match_season_year,
           CASE WHEN minute IS NULL OR minute < 1 THEN 'unknown' WHEN minute <= 15 THEN '01-15'
                WHEN minute <= 30 THEN '16-30' WHEN minute <= 45 THEN '31-45'
                WHEN minute <= 60 THEN '46-60' WHEN minute <= 75 THEN '61-75'
                WHEN minute <= 90 THEN '76-90' ELSE '91+' END AS period,
           count(*) AS event_count, count(*) FILTER (is_goal) AS goals,
           count(*) FILTER (event_type = 'Card') AS cards,
           count(*) FILTER (event_type = 'Subst') AS substitutions,
           count(*) FILTER (is_goal AND extra_time > 0) AS stoppage_goals
    FROM ${match_events}
    GROUP BY ALL
)
SELECT *, goals / nullif(sum(goals) OVER (PARTITION BY match_season_year), 0) AS goal_share
FROM totals
