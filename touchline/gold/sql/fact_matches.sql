WITH matches AS (FROM silver_matches)
FROM ${keyed_matches}
