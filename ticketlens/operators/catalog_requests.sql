-- Catalog search request per genre (DuckDB).
SELECT genre_id,
       'https://catalog.example.test/select?q=documentType:event%20AND%20event_date:[NOW%20TO%20*]%20AND%20ancestorGenreIds:'
       || CAST(genre_id AS VARCHAR) || '&fl=event_id+description+ancestorGenreIds+event_date' AS url
FROM genres
