-- Sections of each home team cut into thirds by their count-weighted mean price (DuckDB; reads section_prices).
WITH means AS (
    SELECT home_team, section_number,
           CAST(sum(CAST(round(avg_price * 100) AS HUGEINT) * count) AS DOUBLE) / (CAST(sum(count) AS DOUBLE) * 100) AS price
    FROM section_prices
    WHERE section_number > 0 AND count > 0 AND home_team IN (SELECT team FROM teams)
    GROUP BY home_team, section_number
),
ranked AS (
    SELECT home_team, section_number,
           row_number() OVER (PARTITION BY home_team ORDER BY price, section_number) AS r,
           count(*) OVER (PARTITION BY home_team) AS n
    FROM means
),
tiers AS (
    SELECT home_team, CASE WHEN 3 * r <= n THEN 1 WHEN 3 * r <= 2 * n THEN 2 ELSE 3 END AS tier, list(section_number ORDER BY section_number) AS sections
    FROM ranked GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY home_team, tier) AS INTEGER) AS rule_id, home_team,
       CAST(NULL AS BIGINT) AS section_lo, CAST(NULL AS BIGINT) AS section_hi, sections, ['Low', 'Med', 'High'][tier] AS section_lmh
FROM tiers
