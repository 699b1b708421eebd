WITH elements AS (
    SELECT record_id, match_id, ingestion_date, unnest(events) AS e,
           generate_subscripts(events, 1) AS place
    FROM bronze_events
), flat AS (
    SELECT record_id, ingestion_date, place, e.time.elapsed AS minute,
           coalesce(e.time.extra, 0) AS extra_time, e.comments AS comments,
           e.id AS t_event, match_id AS t_match, e.team.id AS t_team, e.player.id AS t_player,
           e.player.name AS t_name, e.assist.id AS t_assist, e.type AS t_type, e.detail AS t_detail
    FROM elements
), texts AS (
    SELECT record_id, ingestion_date, place, minute, extra_time, comments,
           nullif(nullif(nullif(nullif(trim(COLUMNS('^t_'), ' '), ''), 'NULL'), 'N/A'), '-')
    FROM flat
)
SELECT try_cast(regexp_extract(t_event, '^[0-9]+$') AS BIGINT) AS event_sk,
       try_cast(regexp_extract(t_match, '^[0-9]+$') AS BIGINT) AS match_src_id,
       try_cast(regexp_extract(t_team, '^[0-9]+$') AS BIGINT) AS team_id,
       t_player AS player_id, t_name AS player_name, t_assist AS assist_player_id,
       minute, extra_time, minute + extra_time AS match_minute_abs,
       t_type AS event_type, t_detail AS event_detail, comments, ingestion_date
FROM texts
WHERE event_sk IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_sk ORDER BY ingestion_date DESC, record_id DESC, place DESC) = 1
