WITH editions AS (
    SELECT tournament_id, match_season_year, count(*) AS match_count
    FROM silver_matches
    WHERE tournament_id IS NOT NULL AND match_season_year IS NOT NULL
    GROUP BY ALL
), played AS (
    SELECT tournament_id, match_season_year, count(*) AS played_count,
           avg(home_team_goals::BIGINT + away_team_goals) AS goals_per_match,
           first(match_id ORDER BY margin DESC, match_id) FILTER (margin > 0)
               AS biggest_win_match_id,
           nullif(max(margin), 0)::BIGINT AS biggest_win_margin
    FROM (SELECT *, abs(home_team_goals::BIGINT - away_team_goals) AS margin
          FROM ${complete_matches})
    GROUP BY ALL
), champion AS (
    SELECT *, count(*) OVER w AS n FROM ${season_champions}
    WINDOW w AS (PARTITION BY tournament_id, match_season_year)
    QUALIFY team_id = min(team_id) OVER w
), scorer AS (
    SELECT *, count(*) OVER w AS n FROM ${top_scorers} WHERE scorer_rank = 1
    WINDOW w AS (PARTITION BY tournament_id, match_season_year)
    QUALIFY player_id = min(player_id) OVER w
)
SELECT md5(tournament_id || '||' || match_season_year) AS tournament_sk,
       tournament_id, match_season_year, tournament_name, match_count,
       coalesce(played_count, 0) AS played_count, goals_per_match, team_id AS champion_team_id,
       team_name AS champion_name, total_points AS champion_points,
       coalesce(champion.n, 0) AS champion_count, player_id AS top_scorer_id,
       player_name AS top_scorer_name, goals AS top_scorer_goals,
       coalesce(scorer.n, 0) AS top_scorer_count, biggest_win_match_id, biggest_win_margin
FROM editions
LEFT JOIN played USING (tournament_id, match_season_year)
LEFT JOIN champion USING (tournament_id, match_season_year)
LEFT JOIN scorer USING (tournament_id, match_season_year)
LEFT JOIN ${dim_tournaments} ON tournament_scr_id = tournament_id
    AND season_year = match_season_year
