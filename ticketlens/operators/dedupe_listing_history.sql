-- Distinct full listing rows (DuckDB).
SELECT DISTINCT row_index, event_id, price, query_time, "row", seats, section, zone FROM listings
