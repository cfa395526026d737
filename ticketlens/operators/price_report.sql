-- The report per game label, days out and section number (DuckDB; reads section_prices and games).
WITH g AS (SELECT DISTINCT event_id, event_date, description FROM games)
SELECT p.event_id,
       strftime(g.event_date, '%j') || split_part(g.description, ' at ', 1)
           || split_part(string_split(g.description, ' at ')[-1], ' Tickets', 1) AS game_id,
       p.days_out, p.section_number, p.avg_price, p.price_stdev, p.away_team, p.home_team, p.count
FROM section_prices p JOIN g ON p.event_id = g.event_id
