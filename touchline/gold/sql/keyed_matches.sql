-- Expects "matches".
SELECT md5(match_id::VARCHAR) AS match_sk, match_id AS match_src_id,
       md5(home_team_id::VARCHAR) AS home_team_sk, md5(away_team_id::VARCHAR) AS away_team_sk,
       md5(venue_id::VARCHAR) AS venue_sk,
       md5(concat(tournament_id, '||', match_season_year)) AS tournament_sk,
       match_date, match_season_year, match_round, match_status, match_referee, COLUMNS('_goals$'),
       is_finished, ingestion_date AS silver_ingestion_date
FROM matches
