WITH events AS (FROM silver_events)
FROM ${player_members}
