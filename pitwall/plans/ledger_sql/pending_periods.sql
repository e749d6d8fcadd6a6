-- Periods with an unrated competitor ledger row.
SELECT DISTINCT league_id, season, round FROM ledgers WHERE kind = 'competitor' AND rating IS NULL
