"""Rating model parameters."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RatingConfig:
    """Parameters of the pairwise Elo recurrence.

    k            step size: change = k * (actual - expected)
    initial      rating of an entity with no usable earlier rating
    scale        logistic scale: e = 1 / (1 + 10 ** ((s_j - s_i) / scale))
    team_weight  share of the team rating in an entry's strength; 0.5 blends
                 competitor and team equally
    reset_on_gap an unrated ledger row (shared drive, unknown team, no
                 opponent, nobody classified) resets the entity to `initial`
                 when True; when False the last real rating carries over
    quantize     legacy whole-number mode: every stored measure is rounded
                 half to even and the rounded rating feeds the next period
    max_fold_rows  leagues with a period of more prepared rows than this are not
                 folded inside one task; they go through the distributed period loop
    """

    k: float = 1.0
    initial: float = 1000.0
    scale: float = 400.0
    team_weight: float = 0.5
    reset_on_gap: bool = True
    quantize: bool = False
    max_fold_rows: int = 5_000_000

    def replace(self, **changes) -> "RatingConfig":
        values = {**self.__dict__, **changes}
        return RatingConfig(**values)


DEFAULT = RatingConfig()
