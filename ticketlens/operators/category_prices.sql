-- Price statistics per game, rounded seating category (hundreds, half up) and days out (DuckDB).
WITH g AS (SELECT DISTINCT event_id, event_date, description FROM games),
l AS (
    SELECT event_id, query_time,
        CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
             THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS price,
        CASE WHEN section IS NULL THEN NULL
             ELSE coalesce(TRY_CAST(regexp_extract(string_split(section, ' ')[-1], '^([0-9]+)', 1) AS BIGINT), 0)
        END AS sn
    FROM listings
),
j AS (
    SELECT l.*, g.description,
        CASE WHEN sn IS NULL OR sn = 0 THEN NULL ELSE sn // 100 + CASE WHEN sn % 100 >= 50 THEN 1 ELSE 0 END END AS section_category,
        date_diff('day', CAST(l.query_time AS DATE), CAST(g.event_date AS DATE)) AS days_out,
        CAST(l.price * 100 AS HUGEINT) AS c
    FROM l JOIN g ON l.event_id = g.event_id
),
a AS (
    SELECT event_id, section_category, days_out, count(c) AS n, sum(c) AS s, sum(c * c) AS q,
           min(price) AS lo, max(price) AS hi, any_value(description) AS description
    FROM j GROUP BY event_id, section_category, days_out
),
r AS (
    SELECT *, CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS mean_c,
              CASE WHEN n > 0 THEN n * q - s * s END AS d FROM a
),
r2 AS (SELECT *, CASE WHEN n > 0 THEN CAST(floor(sqrt(CAST(d AS DOUBLE)) / n + 0.5) AS HUGEINT) END AS r0 FROM r),
r3 AS (
    SELECT *, CASE WHEN n = 0 THEN NULL
                   WHEN r0 > 0 AND (2 * r0 - 1) * (2 * r0 - 1) * n * n > 4 * d THEN r0 - 1
                   WHEN (2 * r0 + 1) * (2 * r0 + 1) * n * n <= 4 * d THEN r0 + 1
                   ELSE r0 END AS sd_c FROM r2
)
SELECT CAST(mean_c AS DOUBLE) / 100 AS avg_price, CAST(sd_c AS DOUBLE) / 100 AS price_stdev,
       CAST(lo AS DOUBLE) AS min_price, CAST(hi AS DOUBLE) AS max_price, CAST(section_category AS BIGINT) AS section_category,
       event_id, CAST(days_out AS BIGINT) AS days_out, CAST(n AS BIGINT) AS count,
       split_part(description, ' at ', 1) AS away_team,
       split_part(string_split(description, ' at ')[-1], ' Tickets', 1) AS home_team
FROM r3
