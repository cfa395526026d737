-- Count-weighted mean of the rounded section means per game and days out (DuckDB; reads section_prices).
SELECT
    CASE WHEN sum(count) > 0
         THEN CAST(sum(CAST(round(avg_price * 100) AS HUGEINT) * count) AS DOUBLE) / (CAST(sum(count) AS DOUBLE) * 100) END
        AS overall_avg_price,
    CAST(sum(count) AS BIGINT) AS total_observations,
    event_id, days_out, away_team, home_team
FROM section_prices
GROUP BY event_id, days_out, away_team, home_team
