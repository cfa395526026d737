-- Distinct games with day of year and away/home team (DuckDB).
SELECT DISTINCT event_id, game_index, event_date, description, venue_name, genre_parent, ancestor_genre_ids,
       strftime(event_date, '%j') AS julian_day,
       split_part(description, ' at ', 1) AS away_team,
       split_part(string_split(description, ' at ')[-1], ' Tickets', 1) AS home_team
FROM games
