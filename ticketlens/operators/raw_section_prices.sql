-- Unrounded mean price and count per game and raw section label, case and trailing spaces ignored (DuckDB).
WITH l AS (
    SELECT event_id, section, rtrim(lower(section)) AS k,
        CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
             THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS price
    FROM listings
)
SELECT min(section) AS section, event_id, CAST(avg(price) AS DOUBLE) AS avg_price, count(price) AS count
FROM l GROUP BY event_id, k
