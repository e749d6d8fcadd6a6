-- Entries, distinct competitors and ordered pairs of every contest.
WITH maxima AS (
    SELECT contest_id, max(position) AS max_position FROM results GROUP BY contest_id
),
entries AS (
    SELECT DISTINCT c.league_id, c.contest_id, c.season, c.round, r.competitor_id, r.team_id,
           coalesce(r.position, m.max_position + 1) AS position
    FROM results r
    JOIN contests c ON c.contest_id = r.contest_id
    LEFT JOIN maxima m ON m.contest_id = r.contest_id
    WHERE r.shared = false
      AND EXISTS (SELECT 1 FROM competitors p WHERE p.league_id = c.league_id AND p.competitor_id = r.competitor_id)
      AND EXISTS (SELECT 1 FROM teams t WHERE t.league_id = c.league_id AND t.team_id = r.team_id)
)
SELECT i.league_id, i.contest_id, i.season, i.round,
       count(*) AS entries,
       count(DISTINCT i.competitor_id) AS competitors,
       CAST(sum((SELECT count(*) FROM entries j
                 WHERE j.contest_id = i.contest_id AND j.league_id = i.league_id
                   AND j.competitor_id <> i.competitor_id)) AS BIGINT) AS pairs
FROM entries i
GROUP BY i.league_id, i.contest_id, i.season, i.round
