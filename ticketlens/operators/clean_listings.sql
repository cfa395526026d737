-- Listings with a numeric price, the section number and the rounded category (DuckDB).
WITH l AS (
    SELECT *,
        CASE WHEN section IS NULL THEN NULL
             ELSE coalesce(TRY_CAST(regexp_extract(string_split(section, ' ')[-1], '^([0-9]+)', 1) AS BIGINT), 0)
        END AS sn
    FROM listings
)
SELECT row_index, event_id,
       CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
            THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS price,
       query_time, "row", seats, section, zone, sn AS section_number,
       CASE WHEN sn IS NULL OR sn = 0 THEN NULL ELSE sn // 100 + CASE WHEN sn % 100 >= 50 THEN 1 ELSE 0 END END AS section_category
FROM l
