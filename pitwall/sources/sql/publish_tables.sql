-- Row counts of the six serving tables.
WITH ledger_rows AS (
    SELECT DISTINCT 'competitor' AS kind, c.league_id, r.competitor_id AS entity_id, c.contest_id
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
    UNION
    SELECT DISTINCT 'team' AS kind, c.league_id, r.team_id AS entity_id, c.contest_id
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
)
SELECT 'competitors' AS table_name, count(*) AS row_count FROM competitors
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'results', count(*) FROM results
UNION ALL SELECT 'contests', count(*) FROM contests c JOIN series s ON s.league_id = c.league_id AND s.series_id = c.series_id
UNION ALL SELECT 'competitor_ledger', count(*) FROM ledger_rows WHERE kind = 'competitor'
UNION ALL SELECT 'team_ledger', count(*) FROM ledger_rows WHERE kind = 'team'
