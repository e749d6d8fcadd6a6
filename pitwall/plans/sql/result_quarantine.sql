-- Results rows that cannot be rated, with the first failing check as reason.
WITH flagged AS (
    SELECT r.*,
           CASE WHEN c.contest_id IS NULL THEN 'unknown_contest'
                WHEN p.competitor_id IS NULL THEN 'unknown_competitor'
                WHEN t.team_id IS NULL THEN 'unknown_team'
                WHEN r.shared IS NULL THEN 'null_shared'
                WHEN r.shared THEN 'shared' END AS reason
    FROM results r
    LEFT JOIN contests c ON c.contest_id = r.contest_id
    LEFT JOIN competitors p ON p.league_id = r.league_id AND p.competitor_id = r.competitor_id
    LEFT JOIN teams t ON t.league_id = r.league_id AND t.team_id = r.team_id
),
passing AS (
    SELECT *, row_number() OVER (PARTITION BY contest_id, league_id, competitor_id, team_id, position, position_text, shared, grid, laps, time_text, gap_millis, points, reason_retired, received_at) AS copy_number
    FROM flagged WHERE reason IS NULL
)
SELECT contest_id, league_id, competitor_id, team_id, position, position_text, shared, grid, laps, time_text, gap_millis, points, reason_retired, received_at, reason FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT contest_id, league_id, competitor_id, team_id, position, position_text, shared, grid, laps, time_text, gap_millis, points, reason_retired, received_at, 'repeat' AS reason FROM passing WHERE copy_number > 1
