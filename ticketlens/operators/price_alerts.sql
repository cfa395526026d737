-- Game sections whose cheapest price fell by at least 20 percent between consecutive priced snapshots (DuckDB).
WITH l AS (
    SELECT event_id, query_time,
        CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
             THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS p,
        CASE WHEN section IS NULL THEN NULL
             ELSE coalesce(TRY_CAST(regexp_extract(string_split(section, ' ')[-1], '^([0-9]+)', 1) AS BIGINT), 0)
        END AS section_number
    FROM listings
),
c AS (
    SELECT event_id, section_number, query_time, min(p) AS price
    FROM l WHERE p IS NOT NULL GROUP BY event_id, section_number, query_time
),
s AS (
    SELECT *, lag(query_time) OVER w AS previous_time, lag(price) OVER w AS prev
    FROM c WINDOW w AS (PARTITION BY event_id, section_number ORDER BY query_time)
)
SELECT event_id, section_number, previous_time, query_time,
       CAST(prev AS DOUBLE) AS previous_price, CAST(price AS DOUBLE) AS price,
       CAST((prev - price) / prev AS DOUBLE) AS drop_share
FROM s WHERE prev > 0 AND prev - price >= CAST('0.2' AS DECIMAL(3,2)) * prev
