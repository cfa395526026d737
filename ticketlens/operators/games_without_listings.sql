-- Games with no listing rows (DuckDB).
SELECT DISTINCT event_id, event_date, description FROM games
WHERE event_id NOT IN (SELECT event_id FROM listings WHERE event_id IS NOT NULL)
