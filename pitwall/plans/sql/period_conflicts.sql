-- Entities entered in two or more contests of one period.
WITH ledger_rows AS (
    SELECT DISTINCT 'competitor' AS kind, c.league_id, r.competitor_id AS entity_id, c.contest_id, c.season, c.round
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
    UNION
    SELECT DISTINCT 'team' AS kind, c.league_id, r.team_id AS entity_id, c.contest_id, c.season, c.round
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
)
SELECT kind, league_id, entity_id, season, round,
       count(*) AS contests, min(contest_id) AS first_contest_id, max(contest_id) AS last_contest_id
FROM ledger_rows
GROUP BY kind, league_id, entity_id, season, round
HAVING count(*) >= 2
