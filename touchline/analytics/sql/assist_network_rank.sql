WITH RECURSIVE links AS (
    SELECT player_id AS scorer, assist_player_id AS assister FROM ${match_events}
    WHERE is_scored AND player_id <> assist_player_id AND player_id <> '0'
        AND assist_player_id <> '0'
), people AS (
    SELECT player_id, count(*) FILTER (NOT scored) AS assists,
           count(*) FILTER (scored) AS assisted_goals
    FROM (SELECT unnest([scorer, assister]) AS player_id, unnest([true, false]) AS scored
        FROM links)
    GROUP BY player_id
), scores AS (
    SELECT 0 AS step, player_id, assists, assisted_goals, 1::DOUBLE AS score FROM people
    UNION ALL
    SELECT own.step + 1, own.player_id, own.assists, own.assisted_goals,
           0.15 + 0.85 * (coalesce(sum(giver.score / giver.assisted_goals), 0)
                          + (SELECT avg(if(assisted_goals = 0, score, 0)) FROM scores))
    FROM scores own
    LEFT JOIN links ON assister = own.player_id
    LEFT JOIN scores giver ON giver.player_id = scorer
    WHERE own.step < 10
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
