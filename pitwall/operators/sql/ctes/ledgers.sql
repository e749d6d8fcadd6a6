-- Both finished ledgers, replayed period by period as one recursive query.
-- Defines the CTE ``ledgers`` (kind, league_id, entity_id, contest_id, season,
-- round, change, rating, actual, expected) over the five source tables.
maxima AS (
    SELECT contest_id, max(position) AS max_position FROM results GROUP BY contest_id
),
ledger_rows AS (
    SELECT DISTINCT 'competitor' AS kind, c.league_id, r.competitor_id AS entity_id, c.contest_id, c.season, c.round
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
    UNION
    SELECT DISTINCT 'team' AS kind, c.league_id, r.team_id AS entity_id, c.contest_id, c.season, c.round
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
),
periods AS (
    SELECT league_id, season, round, dense_rank() OVER (PARTITION BY league_id ORDER BY season, round) AS step
    FROM (SELECT DISTINCT league_id, season, round FROM ledger_rows)
),
stepped AS (
    SELECT l.*, p.step,
           l.contest_id = max(l.contest_id) OVER (PARTITION BY l.kind, l.league_id, l.entity_id, p.step) AS closes
    FROM ledger_rows l JOIN periods p ON p.league_id = l.league_id AND p.season = l.season AND p.round = l.round
),
rated_entries AS (
    SELECT DISTINCT c.league_id, c.contest_id, p.step, r.competitor_id, r.team_id,
           coalesce(r.position, m.max_position + 1) AS position
    FROM results r
    JOIN contests c ON c.contest_id = r.contest_id
    JOIN periods p ON p.league_id = c.league_id AND p.season = c.season AND p.round = c.round
    LEFT JOIN maxima m ON m.contest_id = r.contest_id
    WHERE r.shared = false
      AND EXISTS (SELECT 1 FROM competitors x WHERE x.league_id = c.league_id AND x.competitor_id = r.competitor_id)
      AND EXISTS (SELECT 1 FROM teams x WHERE x.league_id = c.league_id AND x.team_id = r.team_id)
),
last_steps AS (
    SELECT league_id, max(step) AS last_step FROM periods GROUP BY league_id
),
rec AS (
    SELECT league_id, 0 AS step, 'none' AS kind, '' AS entity_id, CAST(NULL AS BIGINT) AS contest_id,
           CAST(NULL AS DOUBLE) AS change, CAST(NULL AS DOUBLE) AS rating, CAST(NULL AS DOUBLE) AS actual,
           CAST(NULL AS DOUBLE) AS expected, CAST(NULL AS DOUBLE) AS state
    FROM last_steps
    UNION ALL
    SELECT n.league_id, n.step, n.kind, n.entity_id, n.contest_id, n.change, n.rating, n.actual, n.expected, n.state
    FROM (
        SELECT q.league_id, q.step, q.kind, q.entity_id, q.contest_id,
               q.change AS change,
               q.prior + q.change AS rating,
               q.actual AS actual,
               q.expected AS expected,
               max(CASE WHEN q.closes THEN q.prior + q.change END) OVER (PARTITION BY q.league_id, q.kind, q.entity_id) AS state
        FROM (
            SELECT r.league_id, r.step, r.kind, r.entity_id, r.contest_id, r.closes,
                   coalesce(pr.state, 1000.0::DOUBLE) AS prior, pr.state AS old_state,
                   u.change, u.actual, u.expected
            FROM (SELECT DISTINCT league_id, step FROM rec) s
            JOIN last_steps ls ON ls.league_id = s.league_id AND s.step < ls.last_step
            JOIN stepped r ON r.league_id = s.league_id AND r.step = s.step + 1
            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pr
                   ON pr.league_id = r.league_id AND pr.kind = r.kind AND pr.entity_id = r.entity_id
            LEFT JOIN (
                SELECT kind, league_id, contest_id, entity_id,
                       avg(actual) AS actual, avg(expected) AS expected, avg(change) AS change
                FROM (
                    SELECT 'competitor' AS kind, league_id, contest_id, competitor_id AS entity_id, actual, expected, actual - expected AS change
                    FROM (
                        SELECT i.league_id, i.contest_id, i.competitor_id, i.team_id,
                               sum(CASE WHEN i.position < j.position THEN 1.0::DOUBLE
                                        WHEN i.position = j.position THEN 0.5::DOUBLE
                                        WHEN i.position > j.position THEN 0.0::DOUBLE END) AS actual,
                               sum(1.0 / (1.0 + pow(10.0, (j.s - i.s) / 400.0))) AS expected
                        FROM (
                            SELECT e.league_id, e.contest_id, e.competitor_id, e.team_id, e.position,
                                   (coalesce(pc.state, 1000.0::DOUBLE) + coalesce(pt.state, 1000.0::DOUBLE)) / 2 AS s
                            FROM rated_entries e
                            JOIN (SELECT DISTINCT league_id, step FROM rec) s2 ON s2.league_id = e.league_id AND e.step = s2.step + 1
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pc
                                   ON pc.league_id = e.league_id AND pc.kind = 'competitor' AND pc.entity_id = e.competitor_id
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pt
                                   ON pt.league_id = e.league_id AND pt.kind = 'team' AND pt.entity_id = e.team_id
                        ) i
                        JOIN (
                            SELECT e.league_id, e.contest_id, e.competitor_id, e.position,
                                   (coalesce(pc.state, 1000.0::DOUBLE) + coalesce(pt.state, 1000.0::DOUBLE)) / 2 AS s
                            FROM rated_entries e
                            JOIN (SELECT DISTINCT league_id, step FROM rec) s3 ON s3.league_id = e.league_id AND e.step = s3.step + 1
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pc
                                   ON pc.league_id = e.league_id AND pc.kind = 'competitor' AND pc.entity_id = e.competitor_id
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pt
                                   ON pt.league_id = e.league_id AND pt.kind = 'team' AND pt.entity_id = e.team_id
                        ) j ON j.league_id = i.league_id AND j.contest_id = i.contest_id AND j.competitor_id <> i.competitor_id
                        GROUP BY i.league_id, i.contest_id, i.competitor_id, i.team_id
                    ) units
                    UNION ALL
                    SELECT 'team', league_id, contest_id, team_id, actual, expected, actual - expected
                    FROM (
                        SELECT i.league_id, i.contest_id, i.competitor_id, i.team_id,
                               sum(CASE WHEN i.position < j.position THEN 1.0::DOUBLE
                                        WHEN i.position = j.position THEN 0.5::DOUBLE
                                        WHEN i.position > j.position THEN 0.0::DOUBLE END) AS actual,
                               sum(1.0 / (1.0 + pow(10.0, (j.s - i.s) / 400.0))) AS expected
                        FROM (
                            SELECT e.league_id, e.contest_id, e.competitor_id, e.team_id, e.position,
                                   (coalesce(pc.state, 1000.0::DOUBLE) + coalesce(pt.state, 1000.0::DOUBLE)) / 2 AS s
                            FROM rated_entries e
                            JOIN (SELECT DISTINCT league_id, step FROM rec) s4 ON s4.league_id = e.league_id AND e.step = s4.step + 1
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pc
                                   ON pc.league_id = e.league_id AND pc.kind = 'competitor' AND pc.entity_id = e.competitor_id
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pt
                                   ON pt.league_id = e.league_id AND pt.kind = 'team' AND pt.entity_id = e.team_id
                        ) i
                        JOIN (
                            SELECT e.league_id, e.contest_id, e.competitor_id, e.position,
                                   (coalesce(pc.state, 1000.0::DOUBLE) + coalesce(pt.state, 1000.0::DOUBLE)) / 2 AS s
                            FROM rated_entries e
                            JOIN (SELECT DISTINCT league_id, step FROM rec) s5 ON s5.league_id = e.league_id AND e.step = s5.step + 1
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pc
                                   ON pc.league_id = e.league_id AND pc.kind = 'competitor' AND pc.entity_id = e.competitor_id
                            LEFT JOIN (SELECT DISTINCT league_id, kind, entity_id, state FROM rec) pt
                                   ON pt.league_id = e.league_id AND pt.kind = 'team' AND pt.entity_id = e.team_id
                        ) j ON j.league_id = i.league_id AND j.contest_id = i.contest_id AND j.competitor_id <> i.competitor_id
                        GROUP BY i.league_id, i.contest_id, i.competitor_id, i.team_id
                    ) team_units
                ) scored
                GROUP BY kind, league_id, contest_id, entity_id
            ) u ON u.kind = r.kind AND u.league_id = r.league_id AND u.contest_id = r.contest_id AND u.entity_id = r.entity_id
        ) q
        UNION ALL
        SELECT c.league_id, c.step + 1, c.kind, c.entity_id, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
               CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), c.state
        FROM (SELECT DISTINCT league_id, step, kind, entity_id, state FROM rec) c
        JOIN last_steps ls ON ls.league_id = c.league_id AND c.step < ls.last_step
        WHERE NOT EXISTS (
            SELECT 1 FROM stepped r
            WHERE r.league_id = c.league_id AND r.step = c.step + 1 AND r.kind = c.kind AND r.entity_id = c.entity_id
        )
    ) n
),
ledgers AS (
    SELECT x.kind, x.league_id, x.entity_id, x.contest_id, l.season, l.round, x.change, x.rating, x.actual, x.expected
    FROM rec x
    JOIN ledger_rows l ON l.kind = x.kind AND l.league_id = x.league_id AND l.entity_id = x.entity_id AND l.contest_id = x.contest_id
)
