WITH clubs AS ${dim_teams}, people AS ${dim_players}
SELECT event_sk, match_src_id, match_date, match_season_year, tournament_name, stadium_name, side,
       own.team_name, other.team_name AS opponent_name, player.player_name,
       assist.player_name AS assist_name, match_minute_abs, event_type, event_detail
FROM ${match_events} e
LEFT JOIN ${dim_tournaments} ON tournament_scr_id = tournament_id
    AND season_year = match_season_year
LEFT JOIN ${dim_stadiums} ON stadium_id = venue_id
LEFT JOIN clubs own ON own.team_id = e.team_id
LEFT JOIN clubs other
       ON other.team_id = CASE side WHEN 'home' THEN away_team_id WHEN 'away' THEN home_team_id END
LEFT JOIN people player ON player.player_src_id = e.player_id
LEFT JOIN people assist ON assist.player_src_id = e.assist_player_id
