SELECT event_sk, match_id, event_type, match_date, match_season_year,
       ingestion_date < match_ingestion_date AS event_came_first
FROM ${match_events}
WHERE abs(epoch_us(ingestion_date) - epoch_us(match_ingestion_date)) <= 168 * 3600000000
