-- Every listing row exactly once, whatever the ranges (DuckDB).
SELECT row_index, event_id, price, query_time, "row", seats, section, zone FROM listings
