WITH matches AS (
    FROM ${complete_matches} WHERE COLUMNS('team_id|tournament_id|_year') IS NOT NULL
), sides AS ${results_by_side},
scoped AS (
    SELECT 'overall' AS scope, * FROM (WITH results AS (FROM sides) FROM ${ranked_records})
    UNION ALL
    SELECT 'home', * FROM (WITH results AS (FROM sides WHERE side = 'home') FROM ${ranked_records})
    UNION ALL
    SELECT 'away', * FROM (WITH results AS (FROM sides WHERE side = 'away') FROM ${ranked_records})
)
SELECT tournament_id, match_season_year, * EXCLUDE (tournament_id, match_season_year) FROM scoped
