-- Per contest: pairs, summed scores and whether both balance.
WITH closing AS (
    SELECT kind, league_id, entity_id, season, round, rating,
           row_number() OVER (PARTITION BY kind, league_id, entity_id, season, round ORDER BY contest_id DESC) AS rn
    FROM ledgers
),
before AS (
    SELECT kind, league_id, entity_id, season, round,
           lag(rating) OVER (PARTITION BY kind, league_id, entity_id ORDER BY season, round) AS previous
    FROM closing WHERE rn = 1
),
priors AS (
    SELECT l.kind, l.league_id, l.entity_id, l.contest_id, coalesce(b.previous, 1000.0) AS prior
    FROM ledgers l JOIN before b USING (kind, league_id, entity_id, season, round)
),
maxima AS (SELECT contest_id, max(position) AS max_position FROM results GROUP BY contest_id),
entries AS (
    SELECT DISTINCT c.league_id, c.contest_id, c.season, c.round, r.competitor_id, r.team_id,
           coalesce(r.position, m.max_position + 1) AS position
    FROM results r
    JOIN contests c ON c.contest_id = r.contest_id
    LEFT JOIN maxima m ON m.contest_id = r.contest_id
    WHERE r.shared = false
      AND EXISTS (SELECT 1 FROM competitors p WHERE p.league_id = c.league_id AND p.competitor_id = r.competitor_id)
      AND EXISTS (SELECT 1 FROM teams t WHERE t.league_id = c.league_id AND t.team_id = r.team_id)
),
priced AS (
    SELECT e.*, pc.prior AS competitor_prior, pt.prior AS team_prior, (pc.prior + pt.prior) / 2 AS s
    FROM entries e
    JOIN priors pc ON pc.kind = 'competitor' AND pc.league_id = e.league_id AND pc.contest_id = e.contest_id AND pc.entity_id = e.competitor_id
    JOIN priors pt ON pt.kind = 'team' AND pt.league_id = e.league_id AND pt.contest_id = e.contest_id AND pt.entity_id = e.team_id
),
pairs AS (
    SELECT i.league_id, i.contest_id, i.season, i.round, i.competitor_id, i.team_id, i.position,
           j.competitor_id AS opponent_id, j.team_id AS opponent_team_id, j.position AS opponent_position,
           i.competitor_prior, i.team_prior, j.competitor_prior AS opponent_prior, j.team_prior AS opponent_team_prior,
           CASE WHEN i.position < j.position THEN 1.0::DOUBLE WHEN i.position = j.position THEN 0.5::DOUBLE
                WHEN i.position > j.position THEN 0.0::DOUBLE END AS r,
           1.0 / (1.0 + pow(10.0, (j.s - i.s) / 400.0)) AS e
    FROM priced i
    JOIN priced j ON j.league_id = i.league_id AND j.contest_id = i.contest_id AND j.competitor_id <> i.competitor_id
),
units AS (
    SELECT league_id, contest_id, season, round, competitor_id, team_id, competitor_prior, team_prior,
           sum(r) AS actual, sum(e) AS expected, sum(r) - sum(e) AS change
    FROM pairs GROUP BY ALL
),
sums AS (
    SELECT league_id, contest_id, count(*) AS pairs,
           CASE WHEN count(r) = count(*) THEN sum(r) END AS sum_actual, sum(e) AS sum_expected
    FROM pairs GROUP BY league_id, contest_id
)
SELECT league_id, contest_id, pairs, sum_actual, sum_expected,
       abs(sum_expected - pairs / 2.0) <= 1e-6 * pairs AND coalesce(sum_actual = pairs / 2.0, true) AS balanced
FROM sums
