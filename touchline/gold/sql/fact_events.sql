WITH events AS (SELECT DISTINCT * FROM silver_events), matches AS (FROM silver_matches)
FROM ${keyed_events}
