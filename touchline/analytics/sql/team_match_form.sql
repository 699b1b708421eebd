WITH matches AS (FROM silver_matches)
SELECT match_id, side, team_id, tournament_id, match_season_year, scored AS goals_scored,
       conceded AS goals_conceded, points, letter AS result_char,
       (row_number() OVER w)::INT AS match_no, (sum(points) OVER w)::BIGINT AS running_points,
       coalesce(string_agg(letter, '') OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
           AS form_before,
       (match_date::DATE - lag(match_date::DATE) OVER w)::INT AS rest_days
FROM ${results_by_side}
WINDOW w AS (PARTITION BY tournament_id, match_season_year, team_id
             ORDER BY match_date NULLS FIRST, match_id, side DESC)
