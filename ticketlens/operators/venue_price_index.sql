-- Count-weighted average price per venue and days out (DuckDB; reads section_prices and games).
WITH v AS (SELECT DISTINCT event_id, venue_name FROM games),
r AS (SELECT p.*, v.venue_name FROM section_prices p JOIN v ON p.event_id = v.event_id)
SELECT venue_name, days_out,
    CASE WHEN sum(count) > 0
         THEN CAST(sum(CAST(round(avg_price * 100) AS HUGEINT) * count) AS DOUBLE) / (CAST(sum(count) AS DOUBLE) * 100) END
        AS overall_avg_price,
    CAST(sum(count) AS BIGINT) AS total_observations,
    count(DISTINCT event_id) AS games
FROM r GROUP BY venue_name, days_out
