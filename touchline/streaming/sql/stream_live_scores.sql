SELECT match_src_id, team_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'Goal' AND coalesce(event_detail, '') <> 'Missed Penalty')
           AS goals,
       count(*) FILTER (event_type = 'Card' AND event_detail = 'Yellow Card') AS yellow_cards,
       count(*) FILTER (event_type = 'Card' AND event_detail = 'Red Card') AS red_cards,
       max(match_minute_abs) AS last_minute
FROM ${latest_event_updates}
WHERE match_src_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL
