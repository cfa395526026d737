-- Games at or after 2026-03-15 12:00:00 (DuckDB).
SELECT DISTINCT event_id, event_date, description FROM games WHERE event_date >= TIMESTAMP '2026-03-15 12:00:00'
