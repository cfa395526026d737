-- Each distinct section text with its parsed number, category and row count (DuckDB).
WITH s AS (
    SELECT section, count(*) AS rows,
        CASE WHEN section IS NULL THEN NULL
             ELSE coalesce(TRY_CAST(regexp_extract(string_split(section, ' ')[-1], '^([0-9]+)', 1) AS BIGINT), 0) END AS sn
    FROM listings GROUP BY section
)
SELECT section, sn AS section_number,
       CASE WHEN sn IS NULL OR sn = 0 THEN NULL ELSE sn // 100 + CASE WHEN sn % 100 >= 50 THEN 1 ELSE 0 END END AS section_category,
       rows
FROM s
