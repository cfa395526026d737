-- Year/day label, day of year and compact game id per game (DuckDB).
SELECT DISTINCT event_id, strftime(event_date, '%Y_%j') AS year_day_label, strftime(event_date, '%j') AS julian_day,
       strftime(event_date, '%j') || split_part(description, ' at ', 1)
           || split_part(string_split(description, ' at ')[-1], ' Tickets', 1) AS game_id
FROM games
