WITH totals AS (
    SELECT tournament_id, team_id, team_name, count(*) FILTER (championship_position = 1) AS titles,
           string_agg(match_season_year::VARCHAR, ',' ORDER BY match_season_year)
               FILTER (championship_position = 1) AS title_seasons,
           count(*) AS seasons_played
    FROM ${known_standings} LEFT JOIN ${dim_teams} USING (team_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY tournament_id ORDER BY titles DESC))::INT AS title_rank
FROM totals
WHERE titles > 0
