-- Rows whose section parses to 0, and all rows (DuckDB).
SELECT count(*) FILTER (WHERE section IS NOT NULL
         AND coalesce(TRY_CAST(regexp_extract(string_split(section, ' ')[-1], '^([0-9]+)', 1) AS BIGINT), 0) = 0)
           AS zero_sections,
       count(*) AS total_rows
FROM listings
