SELECT * FROM match_updates
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingestion_date DESC) = 1
