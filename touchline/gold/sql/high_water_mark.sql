SELECT coalesce(max(ingestion_date), TIMESTAMP '1900-01-01') FROM silver_events
