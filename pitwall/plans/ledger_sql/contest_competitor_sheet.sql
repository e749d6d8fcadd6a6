-- One row per results row with both ledgers and both dimensions.
SELECT r.league_id, r.contest_id, lc.season, lc.round, r.competitor_id, p.name AS competitor_name, r.team_id, t.name AS team_name,
       r.position, lc.rating AS competitor_rating, lc.change AS competitor_change, lc.actual, lc.expected,
       lt.rating AS team_rating, lt.change AS team_change,
       '/' || r.league_id || '/driver/' || r.competitor_id AS competitor_link
FROM results r
JOIN ledgers lc ON lc.kind = 'competitor' AND lc.league_id = r.league_id AND lc.contest_id = r.contest_id AND lc.entity_id = r.competitor_id
JOIN ledgers lt ON lt.kind = 'team' AND lt.league_id = r.league_id AND lt.contest_id = r.contest_id AND lt.entity_id = r.team_id
JOIN competitors p ON p.league_id = r.league_id AND p.competitor_id = r.competitor_id
JOIN teams t ON t.league_id = r.league_id AND t.team_id = r.team_id
