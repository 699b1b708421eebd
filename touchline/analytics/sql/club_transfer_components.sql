WITH RECURSIVE squads AS (
    SELECT DISTINCT team_id, player_id
    FROM silver_events
    SEMI JOIN silver_teams USING (team_id)
    SEMI JOIN silver_players USING (player_id)
    WHERE coalesce(event_detail, '') <> 'Own Goal'
), links AS (
    SELECT DISTINCT a.team_id AS a, b.team_id AS b FROM squads a JOIN squads b USING (player_id)
), reached AS (
    SELECT DISTINCT team_id, team_id AS origin FROM squads
    UNION
    SELECT b, origin FROM reached JOIN links ON a = team_id WHERE origin < b
), markets AS (
    SELECT team_id, min(origin) AS market_id FROM reached GROUP BY team_id
)
SELECT *, count(*) OVER (PARTITION BY market_id) AS market_size,
       (SELECT count(*) FROM squads WHERE squads.team_id = markets.team_id) AS player_count
FROM markets
