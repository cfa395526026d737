-- Listing observations per days-out value (DuckDB).
WITH g AS (SELECT DISTINCT event_id, event_date FROM games)
SELECT CAST(date_diff('day', CAST(l.query_time AS DATE), CAST(g.event_date AS DATE)) AS BIGINT) AS days_out,
       count(*) AS count
FROM listings l JOIN g ON l.event_id = g.event_id
GROUP BY 1
