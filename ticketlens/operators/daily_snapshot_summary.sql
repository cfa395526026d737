-- Snapshot coverage per snapshot date (DuckDB).
SELECT CAST(query_time AS DATE) AS snapshot_date, count(DISTINCT event_id) AS games,
       count(DISTINCT (event_id, query_time)) AS snapshots, count(*) AS listing_rows,
       count(CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
                  THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END) AS priced_rows
FROM listings GROUP BY 1
