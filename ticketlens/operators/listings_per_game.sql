-- Listing rows per game with the game's stored columns (DuckDB).
WITH g AS (SELECT DISTINCT * FROM games)
SELECT g.event_id, g.game_index, g.event_date, g.description, g.venue_name, g.genre_parent, g.ancestor_genre_ids,
       c.n AS listing_count
FROM g JOIN (SELECT event_id, count(*) AS n FROM listings GROUP BY event_id) c ON g.event_id = c.event_id
