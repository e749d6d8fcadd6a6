-- Results rows delivered more than once, with their copy count.
SELECT contest_id, league_id, competitor_id, team_id, position, position_text, shared, grid, laps, time_text, gap_millis, points, reason_retired, received_at, count(*) AS copies
FROM results
GROUP BY ALL
HAVING count(*) >= 2
