-- Changes of each listing's cheapest asking price between consecutive priced snapshots (DuckDB).
WITH p AS (
    SELECT event_id, section, "row", seats, query_time,
        min(CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
                 THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END) AS price
    FROM listings
    GROUP BY event_id, section, "row", seats, query_time
    HAVING min(CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
                    THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END) IS NOT NULL
),
l AS (
    SELECT *, lag(query_time) OVER w AS previous_time, lag(price) OVER w AS prev
    FROM p
    WINDOW w AS (PARTITION BY event_id, section, "row", seats ORDER BY query_time)
)
SELECT event_id, section, "row", seats, previous_time, query_time,
       CAST(prev AS DOUBLE) AS previous_price, CAST(price AS DOUBLE) AS price, CAST(price - prev AS DOUBLE) AS change
FROM l WHERE prev IS NOT NULL AND prev <> price
