-- Chart bounds of every career, widened to multiples of 20.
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
),
both_kinds AS (
    SELECT 'competitor' AS kind, league_id, competitor_id AS entity_id, season, rating FROM hist
    UNION ALL
    SELECT 'team', l.league_id, l.entity_id, l.season, l.rating FROM ledgers l
    JOIN teams t ON t.league_id = l.league_id AND t.team_id = l.entity_id
    JOIN cd ON cd.contest_id = l.contest_id WHERE l.kind = 'team'
)
SELECT kind, league_id, entity_id,
       CAST(floor(min(round(rating, 9)) / 20) * 20 AS DOUBLE) AS y_min,
       CAST(ceiling(max(round(rating, 9)) / 20) * 20 AS DOUBLE) AS y_max
FROM both_kinds GROUP BY kind, league_id, entity_id
