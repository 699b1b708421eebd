-- Expects "events": the rows that may infer a member.
SELECT md5(player_id) AS player_sk, player_id AS player_src_id, player_age, player_firstname,
       player_lastname, player_name, is_injured, player_birth_date, player_country, player_place,
       player_height_cm, player_weight_kg, player_nationality
FROM silver_players
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY ingestion_date DESC, player_name DESC, player_age DESC, player_firstname DESC,
             player_lastname DESC, is_injured DESC, player_birth_date DESC, player_country DESC,
             player_place DESC, player_height_cm DESC, player_weight_kg DESC,
             player_nationality DESC) = 1
UNION ALL
SELECT md5(player_id), player_id, NULL, 'Desconhecido', 'Desconhecido', max(player_name), false,
       NULL, 'Desconhecido', 'Desconhecido', NULL, NULL, 'Desconhecido'
FROM events ANTI JOIN silver_players USING (player_id)
WHERE regexp_full_match(player_id, '[0-9]+')
GROUP BY player_id
