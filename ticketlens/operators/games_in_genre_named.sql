-- Games under any genre whose name holds 'Pro Hoops League' as whole words (DuckDB).
WITH named AS (
    SELECT genre_id FROM genres
    WHERE contains(' ' || regexp_replace(lower(description), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ',
                   ' ' || regexp_replace(lower('Pro Hoops League'), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ')
)
SELECT DISTINCT event_id, event_date, description, genre_parent FROM games
WHERE EXISTS (SELECT 1 FROM named WHERE list_contains(games.ancestor_genre_ids, named.genre_id))
