-- Game ids stored more than once, with the number of distinct full rows (DuckDB).
SELECT event_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT event_id, game_index, event_date, description, venue_name, genre_parent, ancestor_genre_ids, count(*) AS c
      FROM games GROUP BY ALL)
GROUP BY event_id HAVING sum(c) > 1
