WITH roles AS (
    SELECT *, unnest([player_id, assist_player_id]) AS person, unnest([true, false]) AS is_first
    FROM ${match_events}
    WHERE match_season_year IS NOT NULL
)
SELECT match_season_year, person AS player_id, count(DISTINCT match_id) AS match_count,
       count(*) FILTER (is_first AND is_scored) AS goals,
       count(*) FILTER (is_first AND event_type = 'Goal' AND event_detail = 'Own Goal')
           AS own_goals,
       count(*) FILTER (NOT is_first AND is_scored AND roles.player_id IS DISTINCT FROM person)
           AS assists,
       count(*) FILTER (is_first AND event_type = 'Card' AND event_detail = 'Yellow Card')
           AS yellow_cards,
       count(*) FILTER (is_first AND event_type = 'Card' AND event_detail = 'Red Card')
           AS red_cards,
       count(*) FILTER (is_first AND event_type = 'Subst') AS subbed_off,
       count(*) FILTER (NOT is_first AND event_type = 'Subst') AS subbed_on
FROM roles
WHERE person <> '0'
GROUP BY match_season_year, person
