WITH editions AS (
    SELECT tournament_id, match_season_year,
           md5('||' || tournament_id || match_season_year) AS legacy_sk,
           md5(concat(tournament_id, '||', match_season_year)) AS current_sk,
           count(*) AS match_count
    FROM silver_matches
    GROUP BY tournament_id, match_season_year
)
SELECT *, count(legacy_sk) OVER (PARTITION BY legacy_sk) > 1 AS legacy_is_shared,
       EXISTS (FROM silver_tournaments t
               WHERE t.tournament_id IS NOT DISTINCT FROM e.tournament_id
                 AND t.season_year IS NOT DISTINCT FROM e.match_season_year) AS in_dimension
FROM editions e
