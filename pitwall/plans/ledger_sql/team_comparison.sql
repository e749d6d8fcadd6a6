-- Timelines of the compared teams on one sequence per league.
WITH cd AS (
    SELECT c.contest_id, c.league_id, c.season, c.round, c.date, c.official_name, c.series_id, s.short_name
    FROM contests c JOIN series s ON s.league_id = c.league_id AND s.series_id = c.series_id
),
hist AS (
    SELECT l.league_id, l.entity_id AS team_id, t.name, l.contest_id, l.season, l.round,
           cd.date, cd.official_name, cd.short_name, cd.series_id, l.rating, l.change, l.actual, l.expected
    FROM ledgers l
    JOIN teams t ON t.league_id = l.league_id AND t.team_id = l.entity_id
    JOIN cd ON cd.contest_id = l.contest_id
    WHERE l.kind = 'team'
)
SELECT league_id,
       row_number() OVER (PARTITION BY league_id ORDER BY season, round, team_id, contest_id) AS contest_order,
       season, round, date, official_name, team_id, name, rating
FROM hist WHERE team_id IN ('club-000-000', 'club-000-001')
