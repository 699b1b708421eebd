SELECT match_id,
       concat_ws(',',
           if(is_finished AND (home_team_goals IS NULL OR away_team_goals IS NULL),
              'finished_without_score', NULL),
           if(duplicate_of IS NOT NULL, 'listed_twice', NULL),
           if(home_team_id = away_team_id, 'plays_itself', NULL),
           if(home_team_halftime_goals > home_team_fulltime_goals
              OR away_team_halftime_goals > away_team_fulltime_goals
              OR home_team_halftime_goals > home_team_goals
              OR away_team_halftime_goals > away_team_goals
              OR home_team_fulltime_goals > home_team_goals
              OR away_team_fulltime_goals > away_team_goals, 'score_goes_down', NULL)) AS faults,
       duplicate_of
FROM (
    SELECT *, (SELECT min(o.match_id)
               FROM silver_matches o
               WHERE o.match_id < m.match_id AND o.match_date = m.match_date
                 AND o.tournament_id = m.tournament_id AND o.home_team_id = m.home_team_id
                 AND o.away_team_id = m.away_team_id) AS duplicate_of
    FROM silver_matches m
)
WHERE faults <> ''
