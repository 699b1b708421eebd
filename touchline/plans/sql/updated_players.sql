WITH events AS (FROM silver_events UNION ALL FROM event_updates)
FROM ${player_members}
