-- The game catalog export read back: row number in date order, id, ISO date text, description (DuckDB).
WITH g AS (SELECT DISTINCT event_id, event_date, description FROM games)
SELECT CAST(row_number() OVER (ORDER BY event_date, event_id) - 1 AS BIGINT) AS index, event_id,
       strftime(event_date, '%Y-%m-%dT%H:%M:%SZ') AS event_date, description
FROM g
