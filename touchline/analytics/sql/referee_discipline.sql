WITH seen AS (
    SELECT *, lower(trim(split_part(match_referee, ',', 1), ' ')) AS referee,
           event_type = 'Card' AND event_detail IN ('Yellow Card', 'Red Card') AS is_card
    FROM ${match_events}
    WHERE is_finished
)
SELECT referee, count(DISTINCT match_id) AS match_count,
       count(*) FILTER (is_card AND event_detail = 'Yellow Card') AS yellow_cards,
       count(*) FILTER (is_card AND event_detail = 'Red Card') AS red_cards,
       count(*) FILTER (is_card AND team_id = home_team_id) AS home_cards,
       count(*) FILTER (is_card AND team_id = away_team_id) AS away_cards,
       count(*) FILTER (event_type = 'Goal' AND event_detail IN ('Penalty', 'Missed Penalty'))
           AS penalties,
       (yellow_cards + red_cards) / match_count AS cards_per_match
FROM seen
WHERE referee <> ''
GROUP BY referee
