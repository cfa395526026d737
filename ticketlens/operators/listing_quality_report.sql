-- One row of listing data-quality counts (DuckDB).
SELECT count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS price_null,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT (
           regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
           AND TRY_CAST(trim(price) AS DECIMAL(12,2)) IS NOT NULL)) AS price_unusable,
       count(*) FILTER (WHERE section IS NOT NULL
           AND coalesce(TRY_CAST(regexp_extract(string_split(section, ' ')[-1], '^([0-9]+)', 1) AS BIGINT), 0) = 0) AS section_zero,
       count(*) FILTER (WHERE zone IS NULL) AS zone_null,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS repeated_rows
FROM listings
