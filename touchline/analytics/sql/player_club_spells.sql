WITH appearances AS (
    SELECT DISTINCT unnest([player_id, assist_player_id]) AS player_id, match_id, team_id,
           match_date
    FROM ${match_events}
    WHERE team_id IS NOT NULL AND match_date IS NOT NULL
        AND coalesce(event_detail, '') <> 'Own Goal'
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id, team_id)
           AS n,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY match_date, match_id)
               AS at_club
    FROM appearances
    WHERE player_id <> '0'
)
SELECT player_id, (row_number() OVER w)::INT AS spell_no, team_id,
       min(match_date) AS first_match_date, max(match_date) AS last_match_date,
       count(*) AS appearances, lag(team_id) OVER w AS previous_team_id
FROM islands
GROUP BY player_id, team_id, n - at_club
WINDOW w AS (PARTITION BY player_id ORDER BY min(n))
