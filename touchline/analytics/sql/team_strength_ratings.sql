WITH RECURSIVE matches AS (FROM ${complete_matches} WHERE home_team_id <> away_team_id),
sides AS (SELECT team_id, opponent_id, scored::BIGINT - conceded AS margin FROM ${results_by_side}),
strengths AS (
    SELECT DISTINCT 0 AS step, team_id, 0::DOUBLE AS strength FROM sides
    UNION ALL
    SELECT step + 1, sides.team_id, sum(margin + strength) / (count(*) + 5)
    FROM sides JOIN strengths ON strengths.team_id = sides.opponent_id
    WHERE step < 10
    GROUP BY step, sides.team_id
)
SELECT team_id, count(*) AS match_count, sum(margin)::BIGINT AS total_margin,
       100 + strength AS rating
FROM sides JOIN strengths USING (team_id)
WHERE step = 10
GROUP BY team_id, strength
