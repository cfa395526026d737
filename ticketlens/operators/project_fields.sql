-- Listings reduced to the five listing fields (DuckDB).
SELECT price, section, "row", seats, zone FROM listings
