-- Games whose description holds 'Capital Comets' as whole words, any case (DuckDB).
SELECT DISTINCT event_id, event_date, description FROM games
WHERE contains(' ' || regexp_replace(lower(description), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ',
               ' ' || regexp_replace(lower('Capital Comets'), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ')
