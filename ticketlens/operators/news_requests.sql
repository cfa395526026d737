-- News search request per team for the ten days ending 2026-03-15 12:00:00 (DuckDB).
-- Form encoding: space as '+', '*' kept, '~' encoded, other bytes as upper-case %XX.
SELECT team,
       TIMESTAMP '2026-03-05 12:00:00' AS begin_time,
       TIMESTAMP '2026-03-15 12:00:00' AS end_time,
       'https://news.example.test/results?startDate=3%2F5%2F2026&endDate=3%2F15%2F2026&searchString='
       || replace(replace(replace(url_encode(team), '~', '%7E'), '%20', '+'), '%2A', '*')
       || '&dims=5&dateFilter=GO' AS url
FROM teams
