-- Every results row with its imputed position: NULL becomes the contest maximum + 1.
SELECT r.contest_id, r.league_id, r.competitor_id, r.team_id, r.shared,
       r.position AS raw_position,
       coalesce(r.position, m.max_position + 1) AS position
FROM results r
LEFT JOIN (SELECT contest_id, max(position) AS max_position FROM results GROUP BY contest_id) m
       ON m.contest_id = r.contest_id
