SELECT * RENAME (team_id AS team_src_id) FROM ${dim_teams}
