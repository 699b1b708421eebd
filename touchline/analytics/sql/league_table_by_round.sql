WITH matches AS (
    SELECT *, try_cast(match_round[18:] AS INT) AS played_in FROM ${complete_matches}
    WHERE COLUMNS('team_id|tournament_id|_year') IS NOT NULL
      AND regexp_full_match(match_round, 'Regular Season - [0-9]{1,3}')
), totals AS (
    SELECT tournament_id, match_season_year, round_no, team_id,
           count(*) FILTER (played_in <= round_no) AS matches_played,
           count(*) FILTER (played_in <= round_no AND points = 3) AS wins,
           sum(if(played_in <= round_no, scored, 0))::BIGINT AS total_goals_scored,
           sum(if(played_in <= round_no, scored::BIGINT - conceded, 0))::BIGINT AS goal_difference,
           sum(if(played_in <= round_no, points, 0))::BIGINT AS total_points
    FROM (SELECT DISTINCT tournament_id, match_season_year, played_in AS round_no FROM matches)
    JOIN ${results_by_side} USING (tournament_id, match_season_year)
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (
        PARTITION BY tournament_id, match_season_year, round_no
        ORDER BY total_points DESC, wins DESC, goal_difference DESC, total_goals_scored DESC
    ))::INT AS championship_position
    FROM totals
)
SELECT *, lag(championship_position) OVER (
    PARTITION BY tournament_id, match_season_year, team_id ORDER BY round_no
) - championship_position AS position_change
FROM ranked
