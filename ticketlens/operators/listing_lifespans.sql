-- First/last sighting, sightings and cheapest price at both ends per listing identity (DuckDB).
WITH l AS (
    SELECT event_id, section, "row", seats, query_time,
        CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
             THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS p
    FROM listings
),
s AS (
    SELECT event_id, section, "row", seats, count(*) AS rows, count(DISTINCT query_time) AS snapshots,
           min(query_time) AS first_seen, max(query_time) AS last_seen
    FROM l GROUP BY event_id, section, "row", seats
)
SELECT s.event_id, s.section, s."row", s.seats, s.rows, s.snapshots, s.first_seen, s.last_seen,
    (SELECT CAST(min(p) AS DOUBLE) FROM l WHERE l.event_id IS NOT DISTINCT FROM s.event_id AND l.section IS NOT DISTINCT FROM s.section
        AND l."row" IS NOT DISTINCT FROM s."row" AND l.seats IS NOT DISTINCT FROM s.seats AND l.query_time = s.first_seen) AS first_price,
    (SELECT CAST(min(p) AS DOUBLE) FROM l WHERE l.event_id IS NOT DISTINCT FROM s.event_id AND l.section IS NOT DISTINCT FROM s.section
        AND l."row" IS NOT DISTINCT FROM s."row" AND l.seats IS NOT DISTINCT FROM s.seats AND l.query_time = s.last_seen) AS last_price
FROM s
