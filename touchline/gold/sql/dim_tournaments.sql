SELECT DISTINCT md5(concat(tournament_id, '||', season_year)) AS tournament_sk,
       tournament_id AS tournament_scr_id, season_year, tournament_name, country_name,
       season_start, season_end, is_current_season, source_file
FROM silver_tournaments
