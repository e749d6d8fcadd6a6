-- Timelines of the compared competitors on one sequence per league.
WITH cd AS (
    SELECT c.contest_id, c.league_id, c.season, c.round, c.date, c.official_name, c.series_id, s.short_name
    FROM contests c JOIN series s ON s.league_id = c.league_id AND s.series_id = c.series_id
),
hist AS (
    SELECT l.league_id, l.entity_id AS competitor_id, p.name, p.first_name, p.last_name, l.contest_id, l.season, l.round,
           cd.date, cd.official_name, cd.short_name, cd.series_id, l.rating, l.change, l.actual, l.expected
    FROM ledgers l
    JOIN competitors p ON p.league_id = l.league_id AND p.competitor_id = l.entity_id
    JOIN cd ON cd.contest_id = l.contest_id
    WHERE l.kind = 'competitor'
)
SELECT league_id,
       row_number() OVER (PARTITION BY league_id ORDER BY season, round, competitor_id, contest_id) AS contest_order,
       season, round, date, official_name, competitor_id, name, rating
FROM hist WHERE competitor_id IN ('lic-000-000000', 'lic-000-000001', 'lic-000-000002')
