-- Calendar seasons per league.
SELECT DISTINCT league_id, season FROM contests
