-- The replaced table holds the distinct game rows (DuckDB).
SELECT DISTINCT event_id, game_index, event_date, description, venue_name, genre_parent, ancestor_genre_ids FROM games
