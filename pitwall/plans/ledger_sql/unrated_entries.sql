-- Why each unrated competitor ledger row has no rating.
WITH eligible_rows AS (
    SELECT DISTINCT c.league_id, r.contest_id, r.competitor_id
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
    JOIN teams t ON t.league_id = c.league_id AND t.team_id = r.team_id
    WHERE r.shared = false
),
entrants AS (
    SELECT DISTINCT e.league_id, e.contest_id, e.competitor_id FROM eligible_rows e
    JOIN competitors p ON p.league_id = e.league_id AND p.competitor_id = e.competitor_id
),
maxima AS (SELECT contest_id, max(position) AS max_position FROM results GROUP BY contest_id)
SELECT l.league_id, l.entity_id AS competitor_id, l.contest_id, l.season, l.round,
       CASE WHEN NOT EXISTS (SELECT 1 FROM competitors p WHERE p.league_id = l.league_id AND p.competitor_id = l.entity_id)
                THEN 'unknown_competitor'
            WHEN NOT EXISTS (SELECT 1 FROM eligible_rows e WHERE e.league_id = l.league_id AND e.contest_id = l.contest_id AND e.competitor_id = l.entity_id)
                THEN 'not_eligible'
            WHEN NOT EXISTS (SELECT 1 FROM entrants e WHERE e.league_id = l.league_id AND e.contest_id = l.contest_id AND e.competitor_id <> l.entity_id)
                THEN 'no_opponent'
            WHEN (SELECT max_position FROM maxima m WHERE m.contest_id = l.contest_id) IS NULL
                THEN 'nobody_classified' END AS reason
FROM ledgers l WHERE l.kind = 'competitor' AND l.rating IS NULL
