-- Per-game least-squares line of price against days out (DuckDB).
WITH g AS (SELECT DISTINCT event_id, event_date FROM games),
p AS (
    SELECT l.event_id,
        CAST(CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
             THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS DOUBLE) AS y,
        CAST(date_diff('day', CAST(l.query_time AS DATE), CAST(g.event_date AS DATE)) AS DOUBLE) AS x
    FROM listings l JOIN g ON l.event_id = g.event_id
)
SELECT event_id, count(*) AS n,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM p WHERE y IS NOT NULL GROUP BY event_id
