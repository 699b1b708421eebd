WITH league AS (
    SELECT match_id, tournament_id, match_season_year, home_team_id, away_team_id
    FROM silver_matches
    WHERE match_round LIKE 'Regular Season%' AND COLUMNS('team_id|tournament_id|_year') IS NOT NULL
), teams AS (
    SELECT tournament_id, match_season_year, home_team_id AS team_id FROM league
    UNION
    SELECT tournament_id, match_season_year, away_team_id FROM league
), expected AS (
    SELECT tournament_id, match_season_year, h.team_id AS home_team_id, a.team_id AS away_team_id
    FROM teams h JOIN teams a USING (tournament_id, match_season_year)
)
SELECT tournament_id, match_season_year, home_team_id, away_team_id,
       count(match_id) AS fixture_count,
       CASE WHEN home_team_id = away_team_id THEN 'self'
            WHEN fixture_count = 0 THEN 'missing' ELSE 'repeated' END AS issue
FROM expected LEFT JOIN league USING (tournament_id, match_season_year, home_team_id, away_team_id)
GROUP BY tournament_id, match_season_year, home_team_id, away_team_id
HAVING fixture_count <> if(home_team_id = away_team_id, 0, 1)
