-- Race and entity page links of every ledger row.
WITH ledger_rows AS (
    SELECT DISTINCT 'competitor' AS kind, c.league_id, r.competitor_id AS entity_id, c.contest_id, c.season, c.round
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
    UNION
    SELECT DISTINCT 'team' AS kind, c.league_id, r.team_id AS entity_id, c.contest_id, c.season, c.round
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
)
SELECT kind, league_id, entity_id, contest_id,
       '/' || league_id || '/race/' || season || '/' || round AS race_link,
       '/' || league_id || CASE WHEN kind = 'competitor' THEN '/driver/' ELSE '/team/' END || entity_id AS entity_link
FROM ledger_rows
