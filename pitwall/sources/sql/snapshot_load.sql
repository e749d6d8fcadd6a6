-- The loaded results table: every source row, unchanged.
SELECT contest_id, league_id, competitor_id, team_id, position, position_text, shared, grid, laps, time_text, gap_millis, points, reason_retired, received_at FROM results
