SELECT unnest(['dim_teams', 'dim_stadiums', 'dim_tournaments', 'dim_players', 'fact_matches',
               'fact_events', 'league_table']) AS table_name
