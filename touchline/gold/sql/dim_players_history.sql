WITH changes AS (
    SELECT * FROM ${player_snapshots}
    WINDOW w AS (PARTITION BY player_id ORDER BY ingestion_date)
    QUALIFY row_number() OVER w = 1
         OR player_name IS DISTINCT FROM lag(player_name) OVER w
         OR is_injured IS DISTINCT FROM lag(is_injured) OVER w
         OR player_weight_kg IS DISTINCT FROM lag(player_weight_kg) OVER w
         OR player_nationality IS DISTINCT FROM lag(player_nationality) OVER w
)
SELECT player_id, (row_number() OVER w)::INT AS version_no, player_name, is_injured,
       player_weight_kg, player_nationality, ingestion_date AS valid_from,
       lead(ingestion_date) OVER w AS valid_to, lead(ingestion_date) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY player_id ORDER BY ingestion_date)
