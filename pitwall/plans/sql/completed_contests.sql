-- Each league season's calendar up to its latest round with competitor ledger rows.
WITH latest AS (
    SELECT c.league_id, c.season, max(c.round) AS m
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
    GROUP BY c.league_id, c.season
)
SELECT c.league_id, c.season, c.round, c.contest_id, c.date, c.official_name, s.short_name, c.series_id,
       '/' || c.league_id || '/race/' || c.season || '/' || c.round AS race_link
FROM contests c
JOIN series s ON s.league_id = c.league_id AND s.series_id = c.series_id
JOIN latest l ON l.league_id = c.league_id AND l.season = c.season
WHERE c.round <= l.m
