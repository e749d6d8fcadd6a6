"""One career-long rating for every competitor and team, from all results at once.

In equilibrium each rating is 1000 plus the sum of actual minus expected scores over all
head-to-head pairs of its entries, where the expectations come from the very same ratings.
The gap between both sides is driven to zero by fixed-point steps, each scaled by the
slope of the expected score and mixed with the last few steps (Anderson acceleration).

The gap changes at least as fast as the ratings do, so its norm over a league bounds
the distance of every rating from the one solution. That norm is the test for the end.

A league that fits a task is solved there in one go. For a larger one each step is a
distributed job: ratings are joined to entries, contests are scored in parallel and sums
go back to the entities. Both ways take the same steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RatingConfig
from pitwall.operators.fold import BLOCK_PAIRS, contest_scores, whole_groups
from pitwall.session import new_work_dir

#: Largest distance of any rating from the solution.
TOLERANCE = 0.01
#: Earlier steps that a new one is mixed with.
MEMORY = 6

_ENTRY = "league_id int, contest_id bigint, competitor_id string, team_id string, actual double, pairs bigint"
_RATING = "kind string, league_id int, entity_id string, pairs bigint, rating double"
_ENTITY = ["kind", "league_id", "entity_id"]


def score_contests(entries: DataFrame, cfg: RatingConfig = DEFAULT) -> DataFrame:
    """Actual score and number of opponents of every entry; contests where nobody is placed are left out."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, contest):
            codes, positions = pd.factorize(rows["competitor_id"])[0], rows["position"].to_numpy(float)
            ids = rows["contest_id"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(ids[1:] != ids[:-1]) + 1, len(ids)]
            actual, pairs = np.empty(len(ids)), np.empty(len(ids), np.int64)
            for a, b in zip(cuts[:-1], cuts[1:]):
                actual[a:b], _, pairs[a:b], _ = contest_scores(np.zeros(b - a), codes[a:b], positions[a:b], cfg.scale, errors=False)
            yield rows.assign(actual=actual, pairs=pairs)[[c.split()[0] for c in _ENTRY.split(", ")]]

    # Many contests go through Python at once, as most have few entries.
    contest = ["league_id", "contest_id"]
    ordered = entries.where("position is not null").repartition(*contest).sortWithinPartitions(*contest)
    return ordered.mapInPandas(score, _ENTRY).where("pairs > 0")


def expected_scores(strength: np.ndarray, competitor: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected score of each entry of a contest against other competitors, and its slope by strength."""
    odds = np.power(10.0, (strength - strength.max()) / scale)
    expected, slope = np.empty((2, len(odds)))
    rows = max(1, BLOCK_PAIRS // len(odds))
    repeated = len(np.unique(competitor)) < len(competitor)
    for first in range(0, len(odds), rows):
        own = slice(first, first + rows)
        e = odds[own, None] + odds[None, :]
        np.divide(odds[own, None], e, out=e)
        if repeated:
            e *= competitor[own, None] != competitor[None, :]
        else:
            e[np.arange(len(e)), first + np.arange(len(e))] = 0.0
        expected[own] = e.sum(axis=1)
        slope[own] = expected[own] - np.einsum("ij,ij->i", e, e)
    return expected, slope * np.log(10) / scale


def mixing_weights(products: np.ndarray, against: np.ndarray) -> np.ndarray:
    """How much of each earlier step to take back, given the dot products of their changes."""
    return np.linalg.lstsq(products, against, rcond=1e-10)[0]


def solve_league(entries: pd.DataFrame, cfg: RatingConfig) -> pd.DataFrame:
    """Ratings of one league's competitors and teams."""
    entries = entries.sort_values("contest_id", kind="stable")
    c, competitors = pd.factorize(entries["competitor_id"])
    t, teams = pd.factorize(entries["team_id"])
    t, n = t + len(competitors), len(competitors) + len(teams)
    total = lambda values: np.bincount(c, values, n) + np.bincount(t, values, n)
    actual, pairs = total(entries["actual"].to_numpy(float)), total(entries["pairs"].to_numpy(float))
    cuts = np.flatnonzero(np.diff(entries["contest_id"], prepend=np.nan, append=np.nan))
    x, before, steps, changes = np.full(n, cfg.initial), None, [], []
    while True:
        strength, expected, slope = (x[c] + x[t]) / 2, *np.empty((2, len(c)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            expected[a:b], slope[a:b] = expected_scores(strength[a:b], c[a:b], cfg.scale)
        gap = cfg.initial + actual - total(expected) - x
        if np.linalg.norm(gap) <= TOLERANCE:
            break
        move = gap / (1 + total(slope))
        if before is not None:
            steps, changes = [*steps[1 - MEMORY :], x - before[0]], [*changes[1 - MEMORY :], move - before[1]]
        before = x, move
        x = x + move
        if steps:
            d = np.array(changes)
            x = x - mixing_weights(d @ d.T, d @ move) @ (np.array(steps) + d)
    return pd.DataFrame({
        "kind": ["competitor"] * len(competitors) + ["team"] * len(teams), "league_id": entries["league_id"].iloc[0],
        "entity_id": [*competitors, *teams], "pairs": pairs.astype(np.int64), "rating": x,
    })


def _by_entity(entries: DataFrame, *sums: Column) -> DataFrame:
    """Sums over the entries of each competitor and each team."""
    who = F.expr("stack(2, 'competitor', competitor_id, 'team', team_id) as (kind, entity_id)")
    return entries.select("*", who).groupBy(*_ENTITY).agg(*sums)


def solve_spread(spark: SparkSession, entries: DataFrame, cfg: RatingConfig = DEFAULT) -> DataFrame:
    """Ratings of leagues too large for one task: one distributed job for each step."""
    work = new_work_dir(spark, "equilibrium")
    written = 0

    def stage(df: DataFrame) -> DataFrame:
        nonlocal written
        written += 1
        df.write.parquet(f"{work}/{written}")
        return spark.read.schema(df.schema).parquet(f"{work}/{written}")

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows["expected"], rows["slope"] = expected_scores(rows["strength"].to_numpy(), pd.factorize(rows["competitor_id"])[0], cfg.scale)
        return rows[["league_id", "competitor_id", "team_id", "expected", "slope"]]

    none = F.array().cast("array<double>")
    state = _by_entity(entries, F.sum("actual").alias("actual"), F.sum("pairs").alias("pairs")).withColumns(
        {"rating": F.lit(cfg.initial), "before": F.lit(None).cast("double"), "last": F.lit(None).cast("double"), "steps": none, "changes": none}
    )
    state = stage(state)
    while True:
        rated = entries.select("league_id", "contest_id", "competitor_id", "team_id")
        for kind in ("competitor", "team"):
            own = state.where(F.col("kind") == kind).select("league_id", F.col("entity_id").alias(f"{kind}_id"), F.col("rating").alias(f"_{kind}"))
            rated = rated.join(own, ["league_id", f"{kind}_id"])
        rated = rated.withColumn("strength", (F.col("_competitor") + F.col("_team")) / 2).drop("_competitor", "_team")
        scored = rated.groupBy("league_id", "contest_id").applyInPandas(
            score, "league_id int, competitor_id string, team_id string, expected double, slope double"
        )
        sums = _by_entity(scored, F.sum("expected").alias("expected"), F.sum("slope").alias("slope"))
        gap = F.lit(cfg.initial) + F.col("actual") - F.col("expected") - F.col("rating")
        now = state.join(sums, _ENTITY).withColumn("gap", gap).withColumn("move", F.col("gap") / (1 + F.col("slope")))
        # The newest change comes first; before the second step there is none.
        grown = lambda old, new: F.when(F.col("before").isNull(), F.col(old)).otherwise(F.slice(F.concat(F.array(new), F.col(old)), 1, MEMORY))
        now = now.withColumns({"steps": grown("steps", F.col("rating") - F.col("before")), "changes": grown("changes", F.col("move") - F.col("last"))})
        now = stage(now.drop("expected", "slope"))
        d = [F.coalesce(F.get("changes", F.lit(i)), F.lit(0.0)) for i in range(MEMORY)]
        products = [F.sum(a * b) for a in d for b in [*d, F.col("move")]]
        # One row for each of these leagues.
        leagues = now.groupBy("league_id").agg(F.sqrt(F.sum(F.col("gap") ** 2)).alias("norm"), F.array(*products).alias("products")).collect()
        if all(row["norm"] <= TOLERANCE for row in leagues):
            return now.select("kind", "league_id", "entity_id", "pairs", "rating")
        weights = []
        for row in leagues:
            table = np.array(row["products"]).reshape(MEMORY, MEMORY + 1)
            weights.append((row["league_id"], mixing_weights(table[:, :-1], table[:, -1]).tolist()))
        back = F.aggregate(
            F.zip_with(F.zip_with("steps", "changes", lambda a, b: a + b), F.slice("weights", 1, F.size("steps")), lambda a, w: a * w), F.lit(0.0), lambda a, b: a + b
        )
        state = now.join(spark.createDataFrame(weights, "league_id int, weights array<double>"), "league_id").select(
            *_ENTITY, "actual", "pairs", (F.col("rating") + F.col("move") - back).alias("rating"),
            F.col("rating").alias("before"), F.col("move").alias("last"), "steps", "changes",
        )


def equilibrium_ratings(spark: SparkSession, entries: DataFrame, cfg: RatingConfig = DEFAULT) -> DataFrame:
    """Equilibrium ratings of everyone with a head-to-head pair; ``entries`` are distinct rateable entries."""
    path = new_work_dir(spark, "scored-entries")
    score_contests(entries, cfg).write.parquet(path)
    entries = spark.read.schema(_ENTRY).parquet(path)
    sizes = entries.groupBy("league_id").count()
    large = [row["league_id"] for row in sizes.where(F.col("count") > cfg.max_fold_rows).collect()]
    spread = F.col("league_id").isin(large)
    ratings = entries.where(~spread).groupBy("league_id").applyInPandas(lambda rows: solve_league(rows, cfg), _RATING)
    return ratings.unionByName(solve_spread(spark, entries.where(spread), cfg)) if large else ratings
