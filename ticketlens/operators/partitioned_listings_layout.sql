-- Listing rows with their snapshot date, as laid out by date (DuckDB).
SELECT row_index, event_id, price, query_time, "row", seats, section, zone, CAST(query_time AS DATE) AS snapshot_date
FROM listings
