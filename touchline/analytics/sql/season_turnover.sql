WITH placed AS ${known_standings},
moves AS (
    SELECT *, 'joined' AS movement, match_season_year::BIGINT - 1 AS other_year,
           match_season_year AS year
    FROM placed
    UNION ALL
    SELECT *, 'left', match_season_year::BIGINT + 1, match_season_year::BIGINT + 1 FROM placed
)
SELECT tournament_id, year::INT AS match_season_year, team_id, movement, championship_position
FROM moves m
WHERE EXISTS (FROM placed p WHERE p.tournament_id = m.tournament_id
    AND p.match_season_year = other_year)
  AND NOT EXISTS (
      FROM placed p
      WHERE p.tournament_id = m.tournament_id AND p.match_season_year = other_year
        AND p.team_id = m.team_id)
