-- Trailing eleven-date count of distinct articles mentioning each team, per day of the article span (DuckDB).
WITH span AS (SELECT min(CAST(published_at AS DATE)) AS lo, max(CAST(published_at AS DATE)) AS hi FROM articles),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
a AS (
    SELECT DISTINCT article_id, CAST(published_at AS DATE) AS d,
           ' ' || regexp_replace(lower(text), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ' AS t
    FROM articles WHERE text IS NOT NULL
),
m AS (
    SELECT DISTINCT tm.team, a.article_id, a.d
    FROM teams tm JOIN a ON contains(a.t, ' ' || regexp_replace(lower(tm.team), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ')
)
SELECT tm.team, days.day,
       CAST((SELECT count(DISTINCT m.article_id) FROM m
             WHERE m.team = tm.team AND m.d BETWEEN days.day - 10 AND days.day) AS BIGINT) AS count
FROM teams tm, days
