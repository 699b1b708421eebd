WITH matches AS (FROM silver_matches),
results AS (
    FROM ${results_by_side}
    WHERE tournament_id IS NOT NULL AND match_season_year IS NOT NULL AND team_id IS NOT NULL
)
FROM ${ranked_records}
