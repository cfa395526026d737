-- One row of game catalog checks (DuckDB).
SELECT count(*) AS rows, count(DISTINCT event_id) AS distinct_games,
       count(*) FILTER (WHERE description IS NULL) AS description_null,
       count(*) FILTER (WHERE description IS NOT NULL AND NOT contains(description, ' at ')) AS no_at,
       count(*) FILTER (WHERE length(description) > 63) AS long_description,
       count(*) FILTER (WHERE ancestor_genre_ids IS NULL) AS ancestors_null
FROM games
