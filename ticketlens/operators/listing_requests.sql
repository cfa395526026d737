-- Listing search request per distinct stored game (DuckDB).
SELECT DISTINCT event_id,
       'https://catalog.example.test/select?q=documentType:ticket%20AND%20event_id:' || CAST(event_id AS VARCHAR)
       || '&fl=curr_price+section+row_desc+seats+zonedesc' AS url
FROM games
