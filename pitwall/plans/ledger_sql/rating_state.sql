-- Rating each entity carries into its next contest.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY kind, league_id, entity_id ORDER BY season DESC, round DESC, contest_id DESC) AS rn
    FROM ledgers
)
SELECT kind, league_id, entity_id, season, round, contest_id, coalesce(rating, 1000.0) AS rating, rating IS NOT NULL AS rated
FROM latest WHERE rn = 1
