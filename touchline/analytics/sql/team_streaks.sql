WITH matches AS (
    FROM ${complete_matches} WHERE match_date IS NOT NULL AND home_team_id <> away_team_id
), numbered AS (
    SELECT team_id, match_id,
           CASE points WHEN 3 THEN ['win', 'unbeaten']
               WHEN 1 THEN ['unbeaten'] ELSE ['loss'] END AS kinds,
           row_number() OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS n,
           count(*) OVER (PARTITION BY team_id) AS total
    FROM ${results_by_side}
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY team_id, kind ORDER BY n) AS island
    FROM (SELECT *, unnest(kinds) AS kind FROM numbered)
)
SELECT team_id, kind, count(*) AS run_length, arg_min(match_id, n) AS first_match_id,
       arg_max(match_id, n) AS last_match_id, max(n) = max(total) AS is_ongoing
FROM islands
GROUP BY team_id, kind, island
QUALIFY row_number() OVER (PARTITION BY team_id, kind ORDER BY count(*) DESC, min(n)) = 1
