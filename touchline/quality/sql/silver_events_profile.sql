WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (ingestion_date))::VARCHAR FROM silver_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (DESCRIBE silver_events) LEFT JOIN counts USING (column_name)
WHERE column_name <> 'ingestion_date'
GROUP BY column_name
