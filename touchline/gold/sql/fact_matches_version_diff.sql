WITH offered AS (
    UNPIVOT (SELECT match_id, coalesce('=' || COLUMNS(* EXCLUDE (match_id, ingestion_date)), 'null')
             FROM ${latest_match_updates})
    ON COLUMNS(* EXCLUDE (match_id))
), stored AS (
    UNPIVOT (SELECT match_id, coalesce('=' || COLUMNS(* EXCLUDE (match_id, ingestion_date)), 'null')
             FROM silver_matches)
    ON COLUMNS(* EXCLUDE (match_id))
), changed AS (
    SELECT match_id, string_agg(name, ',' ORDER BY name) AS names
    FROM offered JOIN stored USING (match_id, name)
    WHERE offered.value <> stored.value
    GROUP BY match_id
)
SELECT u.match_id,
       CASE WHEN m.match_id IS NULL THEN 'insert' WHEN names IS NULL THEN 'unchanged' ELSE 'update'
       END AS change_type,
       coalesce(names, '') AS changed_columns,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM match_updates) v WHERE v.match_id = u.match_id)
           AS versions,
       coalesce(u.ingestion_date < m.ingestion_date, false) AS is_stale
FROM ${latest_match_updates} u
LEFT JOIN silver_matches m ON m.match_id = u.match_id
LEFT JOIN changed c ON c.match_id = u.match_id
