WITH earlier AS (WITH matches AS (FROM silver_matches) FROM ${standings}),
later AS (WITH matches AS ${merged_matches} FROM ${standings}),
touched AS (
    SELECT tournament_id, match_season_year FROM ${latest_match_updates}
    UNION
    SELECT tournament_id, match_season_year
    FROM silver_matches SEMI JOIN match_updates USING (match_id)
), moves AS (
    SELECT coalesce(b.tournament_id, a.tournament_id) AS tournament_id,
           coalesce(b.match_season_year, a.match_season_year) AS match_season_year,
           coalesce(b.team_id, a.team_id) AS team_id,
           b.total_points AS points_before, a.total_points AS points_after,
           b.championship_position AS position_before, a.championship_position AS position_after
    FROM earlier b FULL JOIN later a
      ON a.tournament_id IS NOT DISTINCT FROM b.tournament_id
     AND a.match_season_year IS NOT DISTINCT FROM b.match_season_year
     AND a.team_id IS NOT DISTINCT FROM b.team_id
)
FROM moves m SEMI JOIN touched t
  ON t.tournament_id IS NOT DISTINCT FROM m.tournament_id
 AND t.match_season_year IS NOT DISTINCT FROM m.match_season_year
