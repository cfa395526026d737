-- Distinct articles per team mentioning it, published 2026-03-05 .. 2026-03-15 (DuckDB).
WITH a AS (
    SELECT DISTINCT article_id, ' ' || regexp_replace(lower(text), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ' AS t
    FROM articles
    WHERE text IS NOT NULL AND CAST(published_at AS DATE) BETWEEN DATE '2026-03-05' AND DATE '2026-03-15'
),
c AS (
    SELECT tm.team, count(DISTINCT a.article_id) AS n
    FROM teams tm JOIN a ON contains(a.t, ' ' || regexp_replace(lower(tm.team), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ')
    GROUP BY tm.team
)
SELECT tm.team, CAST(coalesce(c.n, 0) AS BIGINT) AS count,
       TIMESTAMP '2026-03-05 12:00:00' AS begin_time, TIMESTAMP '2026-03-15 12:00:00' AS end_time
FROM teams tm LEFT JOIN c ON tm.team = c.team
