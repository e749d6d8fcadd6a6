-- Empty competitor ledger: one row per competitor and known contest it entered.
SELECT DISTINCT c.league_id, r.competitor_id AS entity_id, c.contest_id, c.season, c.round,
       CAST(NULL AS DOUBLE) AS change, CAST(NULL AS DOUBLE) AS rating,
       CAST(NULL AS DOUBLE) AS actual, CAST(NULL AS DOUBLE) AS expected
FROM results r
JOIN contests c ON c.contest_id = r.contest_id
