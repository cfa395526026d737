-- Every listing with its game and the calendar days and years to the game (DuckDB).
WITH g AS (SELECT DISTINCT event_id, game_index, event_date, description FROM games)
SELECT l.row_index, l.event_id, l.price, l.query_time, l."row", l.seats, l.section, l.zone,
       g.game_index, g.event_date, g.description,
       CAST(date_diff('day', CAST(l.query_time AS DATE), CAST(g.event_date AS DATE)) AS BIGINT) AS days_out,
       CAST(year(g.event_date) - year(l.query_time) AS BIGINT) AS years_out
FROM listings l JOIN g ON l.event_id = g.event_id
