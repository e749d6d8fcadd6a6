-- Top 10 current ratings per league and kind (rated entities only).
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY kind, league_id, entity_id ORDER BY season DESC, round DESC, contest_id DESC) AS rn
    FROM ledgers
),
state AS (SELECT * FROM latest WHERE rn = 1 AND rating IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, league_id ORDER BY rating DESC, entity_id) AS pos FROM state
)
SELECT kind, league_id, CAST(pos AS INTEGER) AS rank, entity_id, rating, season, round, contest_id
FROM ranked WHERE pos <= 10
