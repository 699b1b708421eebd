SELECT * FROM event_updates
WHERE event_sk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_sk ORDER BY ingestion_date DESC) = 1
