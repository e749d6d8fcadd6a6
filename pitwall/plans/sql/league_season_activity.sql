-- Scheduled and played contests, rows, entrants and late rows per league season.
WITH rows AS (
    SELECT c.league_id, c.season, c.contest_id, c.date, r.competitor_id, r.team_id, r.received_at
    FROM results r JOIN contests c ON c.contest_id = r.contest_id
),
activity AS (
    SELECT league_id, season,
           count(DISTINCT contest_id) AS played,
           count(*) AS result_rows,
           count(DISTINCT competitor_id) AS competitors,
           count(DISTINCT team_id) AS teams,
           count(*) FILTER (WHERE received_at >= CAST(date + INTERVAL 30 DAY AS TIMESTAMP)) AS late_rows
    FROM rows GROUP BY league_id, season
),
scheduled AS (
    SELECT league_id, season, count(*) AS scheduled FROM contests GROUP BY league_id, season
)
SELECT s.league_id, s.season, s.scheduled,
       coalesce(a.played, 0) AS played, coalesce(a.result_rows, 0) AS result_rows,
       coalesce(a.competitors, 0) AS competitors, coalesce(a.teams, 0) AS teams,
       coalesce(a.late_rows, 0) AS late_rows
FROM scheduled s
LEFT JOIN activity a ON a.league_id = s.league_id AND a.season = s.season
