-- The empty competitor ledger after merging each league's first-period rows.
WITH target AS (
    SELECT DISTINCT c.league_id, r.competitor_id, c.contest_id, c.season, c.round
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
),
first_period AS (
    SELECT league_id, min(season * 100000 + round) AS pk FROM ledgers WHERE kind = 'competitor' GROUP BY league_id
),
updates AS (
    SELECT l.league_id, l.entity_id AS competitor_id, l.contest_id, l.change, l.rating, l.actual, l.expected
    FROM ledgers l JOIN first_period f ON f.league_id = l.league_id AND l.season * 100000 + l.round = f.pk
    WHERE l.kind = 'competitor'
)
SELECT t.league_id, t.competitor_id, t.contest_id, t.season, t.round, u.change, u.rating, u.actual, u.expected
FROM target t
LEFT JOIN updates u ON u.league_id = t.league_id AND u.competitor_id = t.competitor_id AND u.contest_id = t.contest_id
