-- Listing history of game ids missing from the game table (DuckDB).
SELECT event_id, count(*) AS listing_rows, count(DISTINCT query_time) AS snapshots,
       min(query_time) AS first_seen, max(query_time) AS last_seen
FROM listings
WHERE event_id NOT IN (SELECT event_id FROM games WHERE event_id IS NOT NULL) AND event_id IS NOT NULL
GROUP BY event_id
