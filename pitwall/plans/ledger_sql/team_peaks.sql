-- Best rating per team; ties to the earliest row, NULL last.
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
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, team_id
                                 ORDER BY rating DESC NULLS LAST, season, round, contest_id) AS rn
    FROM hist
)
SELECT league_id, team_id, name, rating AS peak_rating, contest_id, short_name AS contest_name, date AS contest_date,
       '/' || league_id || '/team/' || team_id AS team_link, '/' || league_id || '/race/' || season || '/' || round AS race_link
FROM ranked WHERE rn = 1
