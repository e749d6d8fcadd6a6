-- Per league season: the competitor with the highest season-end rating.
WITH rated AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, season, entity_id ORDER BY round DESC, contest_id DESC) AS rn
    FROM ledgers WHERE kind = 'competitor' AND rating IS NOT NULL
),
season_end AS (SELECT league_id, season, entity_id, rating FROM rated WHERE rn = 1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY rating DESC, entity_id) AS pos,
           count(*) OVER (PARTITION BY league_id, season) AS rated_competitors
    FROM season_end
)
SELECT r.league_id, r.season, r.entity_id AS competitor_id, p.name, r.rating, r.rated_competitors
FROM ranked r LEFT JOIN competitors p ON p.league_id = r.league_id AND p.competitor_id = r.entity_id
WHERE r.pos = 1
