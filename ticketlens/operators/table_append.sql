-- A new table after one append of every listing row: exactly the listing rows (DuckDB).
SELECT row_index, event_id, price, query_time, "row", seats, section, zone FROM listings
