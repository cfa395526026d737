-- Listings on offer per game, rounded seating category and days out (DuckDB).
WITH g AS (SELECT DISTINCT event_id, event_date, description FROM games),
l AS (
    SELECT event_id, query_time,
        CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
             THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS p,
        CASE WHEN section IS NULL THEN NULL
             ELSE coalesce(TRY_CAST(regexp_extract(string_split(section, ' ')[-1], '^([0-9]+)', 1) AS BIGINT), 0)
        END AS sn
    FROM listings
)
SELECT l.event_id,
       CASE WHEN sn IS NULL OR sn = 0 THEN NULL ELSE sn // 100 + CASE WHEN sn % 100 >= 50 THEN 1 ELSE 0 END END AS section_category,
       CAST(date_diff('day', CAST(l.query_time AS DATE), CAST(g.event_date AS DATE)) AS BIGINT) AS days_out,
       count(*) AS listing_rows, count(p) AS priced_rows, count(DISTINCT l.query_time) AS snapshots,
       split_part(any_value(g.description), ' at ', 1) AS away_team,
       split_part(string_split(any_value(g.description), ' at ')[-1], ' Tickets', 1) AS home_team
FROM l JOIN g ON l.event_id = g.event_id
GROUP BY 1, 2, 3
