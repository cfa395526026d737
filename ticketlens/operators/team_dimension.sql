-- The searched teams with their league (DuckDB).
SELECT team, league_genre_id FROM teams
