-- The genre row 81200 (DuckDB).
SELECT genre_id, description, leaf, genre_parent, ancestor_genre_ids FROM genres WHERE genre_id = 81200
