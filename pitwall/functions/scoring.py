"""Column expressions of the pairwise rating model (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.config import RatingConfig


def outcome(position: Column, opponent_position: Column) -> Column:
    """1.0 for a better (lower) place, 0.5 for a tie, 0.0 for a worse one.

    NULL when either place is NULL: there is deliberately no ``otherwise``.
    """
    return (
        F.when(position < opponent_position, F.lit(1.0))
        .when(position == opponent_position, F.lit(0.5))
        .when(position > opponent_position, F.lit(0.0))
    )


def strength(competitor_prior: Column, team_prior: Column, cfg: RatingConfig) -> Column:
    """Blend of competitor and team rating; the plain mean for team_weight 0.5."""
    w = cfg.team_weight
    if w == 0.5:
        return (competitor_prior + team_prior) / F.lit(2.0)
    return competitor_prior * F.lit(1.0 - w) + team_prior * F.lit(w)


def expectation(own_strength: Column, opponent_strength: Column, cfg: RatingConfig) -> Column:
    """Win probability 1 / (1 + 10^((s_j - s_i) / scale)).

    One ``pow`` and no infinity over infinity for very large rating gaps.
    """
    return F.lit(1.0) / (
        F.lit(1.0) + F.pow(F.lit(10.0), (opponent_strength - own_strength) / F.lit(cfg.scale))
    )


def rating_change(actual: Column, expected: Column, cfg: RatingConfig) -> Column:
    """K * (actual - expected); NULL when the actual score is NULL."""
    if cfg.k == 1.0:
        return actual - expected
    return F.lit(cfg.k) * (actual - expected)


def quantized(value: Column, cfg: RatingConfig) -> Column:
    """Whole-number rounding, half to even, in the legacy mode; identity otherwise."""
    if not cfg.quantize:
        return value
    return F.bround(value, 0)
