-- Listing responses of game 6999000001 (DuckDB).
SELECT DISTINCT response_id, fetched_at FROM responses WHERE kind = 'listings' AND event_id = 6999000001
