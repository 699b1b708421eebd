SELECT window_start, window_start + INTERVAL 7 DAYS AS window_end, count(*) AS rows_received,
       count(DISTINCT event_sk) AS distinct_events,
       count(DISTINCT event_sk) FILTER (
           match_src_id IS NULL OR team_id IS NULL OR match_minute_abs IS NULL OR extra_time IS NULL
       ) AS invalid_events,
       1 - distinct_events / rows_received AS repeat_rate
FROM (
    SELECT *, ingestion_date::DATE::TIMESTAMP - to_days(unnest([0, 1, 2, 3, 4, 5, 6]))
           AS window_start
    FROM silver_events
    WHERE ingestion_date IS NOT NULL
)
GROUP BY window_start
