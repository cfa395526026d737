-- League 'Pro Hoops League' games mentioning 'Capital Comets', not 'preseason'; first 50 in date order (DuckDB).
WITH named AS (
    SELECT genre_id FROM genres
    WHERE contains(' ' || regexp_replace(lower(description), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ',
                   ' ' || regexp_replace(lower('Pro Hoops League'), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ')
),
c AS (
    SELECT DISTINCT event_id, description, event_date, venue_name FROM games
    WHERE EXISTS (SELECT 1 FROM named WHERE list_contains(games.ancestor_genre_ids, named.genre_id))
      AND coalesce(contains(' ' || regexp_replace(lower(description), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ',
                            ' ' || regexp_replace(lower('Capital Comets'), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' '), false)
      AND NOT coalesce(contains(' ' || regexp_replace(lower(description), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ',
                                ' ' || regexp_replace(lower('preseason'), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' '), false)
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY event_date, event_id) - 1 AS BIGINT) AS position,
           event_id, description, event_date, venue_name
    FROM c
) WHERE position BETWEEN 0 AND 49
