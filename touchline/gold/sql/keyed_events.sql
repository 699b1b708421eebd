-- Expects "events" and "matches".
SELECT md5(e.event_sk::VARCHAR) AS event_sk, e.event_sk AS event_src_id,
       md5(match_src_id::VARCHAR) AS match_sk, md5(player_id) AS player_sk,
       md5(team_id::VARCHAR) AS team_sk, md5(assist_player_id) AS assist_player_sk, match_src_id,
       match_minute_abs, minute AS match_minute, extra_time, event_type, event_detail, comments,
       e.ingestion_date AS silver_ingestion_date, m.match_date::DATE AS match_date,
       m.match_season_year
FROM events e LEFT JOIN matches m ON m.match_id = e.match_src_id
