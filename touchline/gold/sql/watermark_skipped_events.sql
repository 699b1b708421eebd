WITH unchanged AS (
    SELECT * EXCLUDE (ingestion_date, source_file) FROM ${latest_event_updates}
    INTERSECT
    SELECT * EXCLUDE (ingestion_date, source_file) FROM silver_events
)
SELECT event_sk, ingestion_date, high_water_mark,
       CASE WHEN ingestion_date IS NULL THEN 'undated'
            WHEN ingestion_date = high_water_mark THEN 'equal' ELSE 'late' END AS reason,
       CASE WHEN event_sk NOT IN (SELECT event_sk FROM silver_events) THEN 'missing'
            WHEN event_sk IN (SELECT event_sk FROM unchanged) THEN 'same' ELSE 'differs' END
                AS effect
FROM (SELECT *, ${high_water_mark} AS high_water_mark FROM ${latest_event_updates})
WHERE ingestion_date IS NULL OR ingestion_date <= high_water_mark
