SELECT player_id, ingestion_date, player_name, is_injured, player_weight_kg, player_nationality
FROM silver_players
WHERE player_id IS NOT NULL AND ingestion_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id, ingestion_date
    ORDER BY player_name DESC, is_injured DESC, player_weight_kg DESC, player_nationality DESC) = 1
