WITH tested AS (
    SELECT table_name, count(*) FILTER (status = 'error') AS errors,
           count(*) FILTER (status = 'warn') AS warnings
    FROM ${gold_table_names} LEFT JOIN ${dq_report} USING (table_name)
    GROUP BY table_name
), skipped AS (
    SELECT 'fact_events' AS table_name FROM tested WHERE table_name = 'fact_matches' AND errors > 0
    UNION
    SELECT 'league_table' FROM tested
    WHERE table_name IN ('fact_matches', 'dim_teams', 'dim_tournaments') AND errors > 0
), statuses AS (
    SELECT table_name,
           CASE WHEN skipped.table_name IS NOT NULL THEN 'skipped' WHEN errors > 0 THEN 'failed'
                WHEN warnings > 0 THEN 'warned' ELSE 'passed' END AS status,
           if(status = 'skipped', NULL, errors)::INT AS failed_tests,
           if(status = 'skipped', NULL, warnings)::INT AS warned_tests
    FROM tested LEFT JOIN skipped USING (table_name)
)
SELECT *, bool_and(status <> 'failed') OVER () AS release_allowed FROM statuses
