WITH mentions AS (
    SELECT DISTINCT event_sk, match_src_id, 'player' AS role, player_id, player_name
    FROM silver_events
    UNION ALL
    SELECT DISTINCT event_sk, match_src_id, 'assist', assist_player_id, assist_player_name
    FROM silver_events
)
SELECT player_id, max(player_name) AS player_name,
       count(*) FILTER (role = 'player') AS player_events,
       count(*) FILTER (role = 'assist') AS assist_events,
       count(DISTINCT match_src_id) AS match_count,
       CASE WHEN NOT regexp_full_match(player_id, '[0-9]+') THEN 'not_numeric'
            WHEN player_events > 0 THEN 'inferred' ELSE 'assist_only' END AS status
FROM mentions ANTI JOIN silver_players USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY player_id
