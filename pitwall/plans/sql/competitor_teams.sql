-- Distinct teams each competitor entered for, with the team name (row's own league).
SELECT DISTINCT r.league_id, r.competitor_id, r.team_id, t.name AS team_name
FROM results r
JOIN teams t ON t.league_id = r.league_id AND t.team_id = r.team_id
