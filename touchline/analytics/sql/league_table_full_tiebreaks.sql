WITH matches AS (
    FROM ${complete_matches}
    WHERE home_team_id <> away_team_id AND COLUMNS('tournament_id|_year') IS NOT NULL
), results AS ${results_by_side},
records AS ${ranked_records},
events AS (FROM ${match_events} WHERE event_type = 'Card'
    AND match_id IN (SELECT match_id FROM matches)),
extended AS (
    SELECT tournament_id, match_season_year, team_id, total_points, wins, goal_difference,
           total_goals_scored, championship_position AS usual_position,
           (SELECT coalesce(sum(points), 0)::BIGINT
            FROM results r
            JOIN records o ON (o.tournament_id, o.match_season_year, o.team_id)
                            = (r.tournament_id, r.match_season_year, r.opponent_id)
            WHERE r.tournament_id = c.tournament_id AND r.match_season_year = c.match_season_year
              AND r.team_id = c.team_id AND o.championship_position = c.championship_position
           ) AS head_to_head_points
    FROM records c
), cards AS (
    SELECT tournament_id, match_season_year, team_id,
           count(*) FILTER (event_detail = 'Red Card') AS reds,
           count(*) FILTER (event_detail = 'Yellow Card') AS yellows
    FROM events
    GROUP BY ALL
)
SELECT extended.* EXCLUDE (usual_position),
       coalesce(reds, 0) AS red_cards, coalesce(yellows, 0) AS yellow_cards,
       (rank() OVER (PARTITION BY tournament_id, match_season_year
                     ORDER BY usual_position, head_to_head_points DESC, red_cards, yellow_cards)
       )::INT AS championship_position
FROM extended
LEFT JOIN cards USING (tournament_id, match_season_year, team_id)
