-- Section price rows selected by each tier rule (DuckDB; reads section_prices and tier_rules).
SELECT r.rule_id, r.section_lmh, p.event_id, p.section_number, p.days_out, p.count
FROM section_prices p
JOIN tier_rules r
  ON rtrim(lower(p.home_team)) = rtrim(lower(r.home_team))
 AND CASE WHEN r.section_lo IS NOT NULL AND r.section_hi IS NOT NULL
          THEN p.section_number BETWEEN r.section_lo AND r.section_hi
          ELSE coalesce(list_contains(r.sections, p.section_number), false) END
