-- Games under genre 1150 through their stored ancestor ids (DuckDB).
SELECT DISTINCT event_id, event_date, description, genre_parent FROM games
WHERE coalesce(list_contains(ancestor_genre_ids, 1150), false)
