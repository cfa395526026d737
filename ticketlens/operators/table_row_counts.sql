-- Exact row count of every stored table (DuckDB).
SELECT 'games' AS table_name, count(*) AS table_rows FROM games
UNION ALL SELECT 'listings', count(*) FROM listings
UNION ALL SELECT 'responses', count(*) FROM responses
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'tier_rules', count(*) FROM tier_rules
