-- Calendar contests with a series row, plus its short name, without session dates.
SELECT c.contest_id, c.league_id, c.season, c.round, c.date, c.time, c.official_name, c.series_id,
       c.scheduled_laps, c.course_length_km, c.qualifying_date, s.short_name
FROM contests c
JOIN series s ON s.league_id = c.league_id AND s.series_id = c.series_id
