"""Forecasts from current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RatingConfig
from pitwall.functions import scoring
from pitwall.operators.prepare import rating_entries
from pitwall.sources.tables import Tables


def next_entry_lists(t: Tables) -> DataFrame:
    """Who is expected in each league's next contest: the entries of its latest one with two or more competitors.

    ``contest_id`` is the first later contest without results, null if the calendar has none.
    """
    order = F.struct("season", "round", "contest_id")
    entries = rating_entries(t)
    held = entries.groupBy("league_id", "season", "round", "contest_id").agg(F.min("competitor_id").alias("_a"), F.max("competitor_id").alias("_b"))
    latest = held.where("_a <> _b").groupBy("league_id").agg(F.max(order).alias("_last"))
    free = t.contests.join(t.results.select("contest_id"), "contest_id", "left_anti").select("league_id", order.alias("_free"))
    following = free.join(latest, "league_id").where("_free > _last").groupBy("league_id").agg(F.min("_free").alias("_next"))
    listed = entries.join(latest.select("league_id", "_last.contest_id"), ["league_id", "contest_id"])
    listed = listed.select("league_id", "competitor_id", "team_id").distinct()
    return listed.join(following.select("league_id", "_next.contest_id"), "league_id", "left")


def next_contest_forecast(t: Tables, state: DataFrame, cfg: RatingConfig = DEFAULT) -> DataFrame:
    """Head-to-head score that every expected entry should reach against the others, and its rank.

    ``state`` is the rating state of all competitors and teams.
    """
    entries = next_entry_lists(t)
    for kind in ("competitor", "team"):
        ratings = state.where(F.col("kind") == kind).select("league_id", F.col("entity_id").alias(f"{kind}_id"), F.col("rating").alias(f"{kind}_rating"))
        entries = entries.join(ratings, ["league_id", f"{kind}_id"])
    strength = scoring.strength(F.col("competitor_rating"), F.col("team_rating"), cfg)
    entries = entries.withColumn("_s", strength)
    others = entries.select("league_id", F.col("competitor_id").alias("_other"), F.col("_s").alias("_t"))
    # Only the entries of one contest for each league are paired.
    pairs = entries.join(others, "league_id").where("competitor_id <> _other")
    columns = ["league_id", "contest_id", "competitor_id", "team_id", "competitor_rating", "team_rating"]
    scores = pairs.groupBy(*columns).agg(F.sum(scoring.expectation(F.col("_s"), F.col("_t"), cfg)).alias("expected"))
    highest = Window.partitionBy("league_id").orderBy(F.round("expected", 6).desc())
    return scores.withColumn("expected_rank", F.rank().over(highest).cast("long"))
