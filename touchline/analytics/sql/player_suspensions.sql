WITH played AS (
    FROM ${complete_matches}
    WHERE home_team_id <> away_team_id AND COLUMNS('tournament_id|_year|match_date') IS NOT NULL
), cards AS (
    SELECT *, row_number() OVER (
               PARTITION BY tournament_id, match_season_year, team_id, player_id, event_detail
               ORDER BY match_date, match_id) AS card_no
    FROM ${match_events}
    WHERE event_type = 'Card' AND player_id <> '0' AND side IS NOT NULL
      AND match_id IN (SELECT match_id FROM played)
), bans AS (
    SELECT tournament_id, match_season_year, team_id, player_id, match_id, match_date,
           if(bool_or(event_detail = 'Red Card'), 'red_card', 'yellow_cards') AS reason
    FROM cards
    WHERE event_detail = 'Red Card' OR event_detail = 'Yellow Card' AND card_no % 3 = 0
    GROUP BY ALL
), scheduled AS (
    SELECT * EXCLUDE (match_date),
           (SELECT first(p.match_id ORDER BY p.match_date, p.match_id)
            FROM played p
            WHERE p.tournament_id = b.tournament_id AND p.match_season_year = b.match_season_year
              AND b.team_id IN (p.home_team_id, p.away_team_id)
              AND (p.match_date, p.match_id) > (b.match_date, b.match_id)) AS banned_match_id
    FROM bans b
)
SELECT *, EXISTS (
           FROM silver_events e
           WHERE e.match_src_id = s.banned_match_id
             AND s.player_id IN (e.player_id, e.assist_player_id)) AS appeared_anyway
FROM scheduled s
