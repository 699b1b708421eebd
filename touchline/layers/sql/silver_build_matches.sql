WITH texts AS (
    SELECT record_id, source_file, ingestion_date,
           nullif(nullif(nullif(nullif(trim(replace(replace(
               COLUMNS(* EXCLUDE (record_id, source_file, ingestion_date)),
               chr(0), ''), chr(65279), ''), ' '), ''), 'NULL'), 'N/A'), '-')
    FROM bronze_matches
), typed AS (
    SELECT record_id, source_file, ingestion_date, match_round, match_status, match_referee,
           try_cast(regexp_extract(COLUMNS('^(match|.*team|venue|tournament)_id$'),
                                   '^([0-9]+)(\.0)?$', 1) AS BIGINT),
           try_cast(regexp_extract(COLUMNS('_goals$|_year$'), '^([0-9]+)(\.0)?$', 1) AS INTEGER),
           CASE
               WHEN regexp_full_match(match_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d[+-]\d\d:\d\d')
               THEN try_strptime(match_date[1:19], '%Y-%m-%dT%H:%M:%S')
                    - to_minutes(if(match_date[20] = '-', -1, 1)
                                 * (match_date[21:22]::INT * 60 + match_date[24:25]::INT))
               WHEN regexp_full_match(match_date, '\d\d/\d\d/\d{4} \d\d:\d\d')
               THEN try_strptime(match_date, '%d/%m/%Y %H:%M')
           END AS match_date
    FROM texts
)
SELECT match_id, home_team_id, away_team_id, venue_id, tournament_id, match_season_year, match_date,
       match_round, match_status, match_referee, home_team_goals, away_team_goals,
       home_team_halftime_goals, away_team_halftime_goals, home_team_fulltime_goals,
       away_team_fulltime_goals, coalesce(match_status = 'Match Finished', false) AS is_finished,
       source_file, ingestion_date
FROM typed
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingestion_date DESC, record_id DESC) = 1
