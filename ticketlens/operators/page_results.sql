-- First page (50 rows) of games under genre 1150 in date order (DuckDB).
WITH c AS (
    SELECT DISTINCT event_id, event_date, description FROM games
    WHERE coalesce(list_contains(ancestor_genre_ids, 1150), false)
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY event_date, event_id) - 1 AS BIGINT) AS position, event_id, event_date, description
    FROM c
) WHERE position BETWEEN 0 AND 49
