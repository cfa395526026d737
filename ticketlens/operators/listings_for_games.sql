-- Listing history of regular-season games at or after 2026-03-15 12:00:00 (DuckDB).
SELECT l.* FROM listings l
WHERE l.event_id IN (
    SELECT event_id FROM games
    WHERE event_date >= TIMESTAMP '2026-03-15 12:00:00' AND coalesce(list_contains(ancestor_genre_ids, 81200), false)
)
