-- Weighted roll-up per tier rule, game and days out (DuckDB; reads section_prices and tier_rules).
WITH m AS (
    SELECT r.rule_id, r.section_lmh, p.*
    FROM section_prices p
    JOIN tier_rules r
      ON rtrim(lower(p.home_team)) = rtrim(lower(r.home_team))
     AND CASE WHEN r.section_lo IS NOT NULL AND r.section_hi IS NOT NULL
              THEN p.section_number BETWEEN r.section_lo AND r.section_hi
              ELSE coalesce(list_contains(r.sections, p.section_number), false) END
)
SELECT rule_id,
    CASE WHEN sum(count) > 0
         THEN CAST(sum(CAST(round(avg_price * 100) AS HUGEINT) * count) AS DOUBLE) / (CAST(sum(count) AS DOUBLE) * 100) END
        AS overall_avg_price,
    CAST(sum(count) AS BIGINT) AS total_observations,
    event_id, days_out, away_team, home_team, section_lmh
FROM m
GROUP BY rule_id, section_lmh, event_id, days_out, away_team, home_team
