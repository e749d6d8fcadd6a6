-- Ordered pairs of distinct rateable entries of one contest with different competitors.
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
),
pairs AS (
    SELECT i.league_id, i.contest_id, i.competitor_id, i.team_id, i.position,
           j.competitor_id AS opponent_id, j.team_id AS opponent_team_id, j.position AS opponent_position,
           CASE WHEN i.position < j.position THEN 1.0::DOUBLE
                WHEN i.position = j.position THEN 0.5::DOUBLE
                WHEN i.position > j.position THEN 0.0::DOUBLE END AS outcome
    FROM entries i
    JOIN entries j ON j.league_id = i.league_id AND j.contest_id = i.contest_id AND j.competitor_id <> i.competitor_id
)
SELECT league_id, contest_id, competitor_id, team_id, position, opponent_id, opponent_team_id, opponent_position
FROM pairs
