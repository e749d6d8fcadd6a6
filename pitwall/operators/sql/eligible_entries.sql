-- Rateable results rows (repeats kept) with contest, abbreviation and team name.
WITH maxima AS (
    SELECT contest_id, max(position) AS max_position FROM results GROUP BY contest_id
)
SELECT c.league_id, c.contest_id, c.season, c.round, c.official_name,
       r.competitor_id, p.abbreviation, r.team_id, t.name AS team_name,
       coalesce(r.position, m.max_position + 1) AS position
FROM results r
JOIN contests c ON c.contest_id = r.contest_id
LEFT JOIN maxima m ON m.contest_id = r.contest_id
JOIN competitors p ON p.league_id = c.league_id AND p.competitor_id = r.competitor_id
JOIN teams t ON t.league_id = c.league_id AND t.team_id = r.team_id
WHERE r.shared = false
