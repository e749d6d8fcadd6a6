-- Previous competitor ledger row's rating, 1000 if none or NULL.
SELECT league_id, entity_id, contest_id, season, round,
       coalesce(lag(rating) OVER (PARTITION BY league_id, entity_id ORDER BY season, round, contest_id), 1000.0) AS prior
FROM ledgers WHERE kind = 'competitor'
