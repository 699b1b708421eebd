SELECT event_sk, e.player_id, match_date, s.ingestion_date AS snapshot_date, s.player_name,
       is_injured, player_weight_kg, player_nationality
FROM ${match_events} e
LEFT JOIN ${player_snapshots} s ON s.player_id = e.player_id AND s.ingestion_date <= e.match_date
QUALIFY row_number() OVER (PARTITION BY event_sk ORDER BY s.ingestion_date DESC) = 1
