-- Games whose description lacks 'preseason' as whole words; NULL descriptions pass (DuckDB).
SELECT DISTINCT event_id, event_date, description FROM games
WHERE NOT coalesce(contains(' ' || regexp_replace(lower(description), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ',
                            ' ' || regexp_replace(lower('preseason'), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' '), false)
