SELECT match_season_year, count(DISTINCT match_id) AS match_count,
       count(DISTINCT tournament_id) AS tournament_count, count(DISTINCT event_sk) AS event_count,
       min(match_date) AS first_match_date, max(match_date) AS last_match_date
FROM silver_matches LEFT JOIN silver_events ON match_src_id = match_id
WHERE match_season_year < 2010 OR match_season_year > 2024
GROUP BY match_season_year
