SELECT match_season_year, count(*) AS match_count, count(*) FILTER (is_finished) AS finished_count,
       min(match_id) AS min_match_id, max(match_id) AS max_match_id,
       (coalesce(sum(home_team_goals), 0) + coalesce(sum(away_team_goals), 0))::BIGINT
           AS total_goals,
       max(match_date) AS last_match_date
FROM silver_matches
GROUP BY match_season_year
