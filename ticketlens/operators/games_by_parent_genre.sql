-- Games whose direct parent genre is 81201 (DuckDB).
SELECT DISTINCT event_id, event_date, description, genre_parent FROM games WHERE genre_parent = 81201
