SELECT DISTINCT event_sk AS event_src_id, match_src_id,
       earlier.match_date::DATE AS old_match_date, later.match_date::DATE AS new_match_date,
       earlier.match_season_year AS old_season_year, later.match_season_year AS new_season_year,
       if(earlier.match_id IS NULL, 'match_arrived', 'match_changed') AS reason
FROM silver_events
LEFT JOIN silver_matches earlier ON earlier.match_id = match_src_id
LEFT JOIN ${merged_matches} later ON later.match_id = match_src_id
WHERE old_match_date IS DISTINCT FROM new_match_date
   OR old_season_year IS DISTINCT FROM new_season_year
