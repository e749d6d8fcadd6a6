-- Per league: earliest period touched by rows received since 2026-01-01 and the work behind it.
WITH rows AS (
    SELECT c.league_id, c.season, c.round, r.received_at
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
),
frontier AS (
    SELECT league_id, min(season * 100000 + round) AS first_period, count(*) AS new_rows
    FROM rows WHERE received_at >= TIMESTAMP '2026-01-01 00:00:00'
    GROUP BY league_id
),
periods AS (SELECT DISTINCT league_id, season, round FROM rows)
SELECT f.league_id,
       CAST(f.first_period // 100000 AS INTEGER) AS season,
       CAST(f.first_period % 100000 AS INTEGER) AS round,
       f.new_rows,
       count(*) AS periods_to_replay
FROM frontier f
JOIN periods p ON p.league_id = f.league_id AND p.season * 100000 + p.round >= f.first_period
GROUP BY f.league_id, f.first_period, f.new_rows
