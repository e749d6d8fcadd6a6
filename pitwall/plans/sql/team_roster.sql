-- Distinct competitors each team fielded, with the competitor name (row's own league).
SELECT DISTINCT r.league_id, r.team_id, r.competitor_id, p.name AS competitor_name
FROM results r
JOIN competitors p ON p.league_id = r.league_id AND p.competitor_id = r.competitor_id
