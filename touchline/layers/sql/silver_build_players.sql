WITH documents AS (
    SELECT record_id, ingestion_date, if(json_valid(payload), payload, NULL) -> 'player' AS p
    FROM bronze_players
), flat AS (
    SELECT record_id, ingestion_date, p ->> 'id' AS t_id, p ->> 'age' AS t_age,
           p ->> 'firstname' AS t_first, p ->> 'lastname' AS t_last, p ->> 'name' AS t_name,
           p ->> 'injured' AS t_injured, p ->> '$.birth.date' AS t_born,
           p ->> '$.birth.country' AS t_country, p ->> '$.birth.place' AS t_place,
           p ->> 'height' AS t_height, p ->> 'weight' AS t_weight,
           p ->> 'nationality' AS t_nationality
    FROM documents
), texts AS (
    SELECT record_id, ingestion_date,
           nullif(nullif(nullif(nullif(trim(COLUMNS('^t_'), ' '), ''), 'NULL'), 'N/A'), '-')
    FROM flat
)
SELECT t_id AS player_id, try_cast(regexp_extract(t_age, '[0-9]+') AS INTEGER) AS player_age,
       t_first AS player_firstname, t_last AS player_lastname, t_name AS player_name,
       CASE t_injured WHEN 'true' THEN true WHEN 'false' THEN false END AS is_injured,
       try_cast(regexp_extract(t_born, '^\d{4}-\d\d-\d\d$') AS DATE) AS player_birth_date,
       t_country AS player_country, t_place AS player_place,
       try_cast(regexp_extract(t_height, '[0-9]+') AS INTEGER) AS player_height_cm,
       try_cast(regexp_extract(t_weight, '[0-9]+') AS INTEGER) AS player_weight_kg,
       t_nationality AS player_nationality, ingestion_date
FROM texts
WHERE regexp_full_match(t_id, '[0-9]+')
QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY ingestion_date DESC, record_id DESC) = 1
