WITH loaded AS (
    WITH events AS (
        SELECT * FROM event_updates
        WHERE event_sk IS NOT NULL AND ingestion_date > ${high_water_mark}
        QUALIFY row_number() OVER (PARTITION BY event_sk ORDER BY ingestion_date DESC) = 1
    ), matches AS ${merged_matches}
    FROM ${keyed_events}
)
FROM loaded
UNION ALL
FROM ${fact_events} stored ANTI JOIN loaded USING (event_src_id)
