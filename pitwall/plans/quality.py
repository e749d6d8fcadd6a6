"""Delivery-health and validation reports over the results feed.

These run before or beside rating: they find re-delivered rows, rows that
cannot be rated, one-contest-per-period violations, late deliveries and the
work an incremental re-rating would need. All are aggregates and joins with
map-side partial aggregation; no group is collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.prepare import contest_position_maxima, ledger_rows, rating_entries
from pitwall.sources.tables import RESULT_COLUMNS, Tables

# Quarantine reasons, in the order the checks apply.
REASONS = ["unknown_contest", "unknown_competitor", "unknown_team", "null_shared", "shared", "repeat"]
LATE_AFTER_DAYS = 30
# Copies of one row re-expanded by a single task; larger groups are split.
COPY_CHUNK = 1 << 20


def duplicate_results(results: DataFrame) -> DataFrame:
    """Distinct results rows that occur twice or more, with their copy count.

    Grouping treats NULL as equal to NULL, as row identity requires.
    """
    return (
        results.groupBy(*RESULT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _flag(df: DataFrame, other: DataFrame, keys, name: str) -> DataFrame:
    return df.join(other.select(*keys).distinct().withColumn(name, F.lit(True)), keys, "left")


def quarantine_rows(t: Tables, chunk: int = COPY_CHUNK) -> DataFrame:
    """Every results row once, with ``table`` 'clean' or 'quarantine' and its reason.

    The first failing check names the reason. Of k identical rows passing the
    other checks, one is clean and k-1 are repeats. Identical rows are counted
    by one aggregate (map-side combined, so a huge group of copies costs one
    row per task) and re-expanded. Groups above ``chunk`` copies are expanded
    in chunks spread over tasks, so no single task generates a whole hot group.
    """
    flagged = _flag(t.results, t.contests, ["contest_id"], "_contest")
    flagged = _flag(flagged, t.competitors, ["league_id", "competitor_id"], "_comp")
    flagged = _flag(flagged, t.teams, ["league_id", "team_id"], "_team")
    reason = (
        F.when(F.col("_contest").isNull(), F.lit("unknown_contest"))
        .when(F.col("_comp").isNull(), F.lit("unknown_competitor"))
        .when(F.col("_team").isNull(), F.lit("unknown_team"))
        .when(F.col("shared").isNull(), F.lit("null_shared"))
        .when(F.col("shared"), F.lit("shared"))
    )
    groups = (
        flagged.withColumn("reason", reason)
        .groupBy(*RESULT_COLUMNS, "reason")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    small = groups.where(F.col("_k") <= chunk).select(
        *RESULT_COLUMNS, "reason", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k"))).alias("_i")
    )
    size = F.lit(chunk).cast("long")
    hot = (
        groups.where(F.col("_k") > chunk)
        .select(*RESULT_COLUMNS, "reason", "_k", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_k") - 1) / size).cast("long"))).alias("_c"))
        .withColumn("_c", F.col("_c").cast("long"))
        .repartition("_c", "contest_id", "competitor_id")
        .select(
            *RESULT_COLUMNS,
            "reason",
            F.explode(F.sequence(F.col("_c") * size + 1, F.least(F.col("_k"), (F.col("_c") + 1) * size))).alias("_i"),
        )
    )
    rows = small.unionByName(hot)
    first_clean = F.col("reason").isNull() & (F.col("_i") == 1)
    return rows.select(
        *RESULT_COLUMNS,
        F.when(first_clean, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("reason"), F.lit("repeat")))
        .alias("reason"),
        F.when(first_clean, F.lit("clean")).otherwise(F.lit("quarantine")).alias("table"),
    )


def quarantine_split(t: Tables, chunk: int = COPY_CHUNK) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); together they equal the input."""
    rows = quarantine_rows(t, chunk)
    clean = rows.where(F.col("table") == "clean").select(*RESULT_COLUMNS)
    held = rows.where(F.col("table") == "quarantine").select(*RESULT_COLUMNS, "reason")
    return clean, held


def unrated_entries(t: Tables, ledgers: DataFrame) -> DataFrame:
    """Why each unrated competitor ledger row has no rating (first reason)."""
    unrated = ledgers.where((F.col("kind") == "competitor") & F.col("rating").isNull()).select(
        "league_id", F.col("entity_id").alias("competitor_id"), "contest_id", "season", "round"
    )
    known = t.competitors.select("league_id", "competitor_id").distinct().withColumn("_known", F.lit(True))
    teams = t.teams.select("league_id", "team_id").distinct().withColumn("_team", F.lit(True))
    contest_league = t.contests.select("contest_id", "league_id")
    rows = (
        t.results.where(F.col("shared") == F.lit(False))
        .select("contest_id", "competitor_id", "team_id")
        .join(contest_league, "contest_id")
        .join(teams, ["league_id", "team_id"])
        .select("league_id", "contest_id", "competitor_id")
        .distinct()
        .withColumn("_eligible_row", F.lit(True))
    )
    entries = rating_entries(t)
    field = entries.groupBy("league_id", "contest_id").agg(
        F.count_distinct("competitor_id").alias("_field")
    )
    mine = entries.select("league_id", "contest_id", "competitor_id").distinct().withColumn("_entered", F.lit(True))
    maxima = contest_position_maxima(t.results)
    out = (
        unrated.join(known, ["league_id", "competitor_id"], "left")
        .join(rows, ["league_id", "contest_id", "competitor_id"], "left")
        .join(mine, ["league_id", "contest_id", "competitor_id"], "left")
        .join(field, ["league_id", "contest_id"], "left")
        .join(maxima, "contest_id", "left")
    )
    others = F.coalesce(F.col("_field"), F.lit(0)) - F.when(F.col("_entered"), 1).otherwise(0)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_competitor"))
        .when(F.col("_eligible_row").isNull(), F.lit("not_eligible"))
        .when(others <= 0, F.lit("no_opponent"))
        .when(F.col("max_position").isNull(), F.lit("nobody_classified"))
    )
    return out.select("league_id", "competitor_id", "contest_id", "season", "round", reason.alias("reason"))


def period_conflicts(t: Tables) -> DataFrame:
    """Entities entered in two or more contests of one period."""
    rows = ledger_rows(t)
    return (
        rows.groupBy("kind", "league_id", "entity_id", "season", "round")
        .agg(
            F.count(F.lit(1)).alias("contests"),
            F.min("contest_id").alias("first_contest_id"),
            F.max("contest_id").alias("last_contest_id"),
        )
        .where(F.col("contests") >= 2)
    )


def league_season_activity(t: Tables, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Scheduled and played contests, rows, entrants and late rows per league season."""
    contests = t.contests.select("contest_id", "league_id", "season", "date")
    deadline = F.date_add(F.col("date"), late_after_days).cast("timestamp_ntz")
    rows = t.results.select("contest_id", "competitor_id", "team_id", "received_at").join(contests, "contest_id")
    per_contest = rows.groupBy("league_id", "season", "contest_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("received_at") >= deadline, 1)).alias("_late"),
    )
    played = per_contest.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("_rows").alias("result_rows"),
        F.sum("_late").alias("late_rows"),
    )
    comps = rows.select("league_id", "season", "competitor_id").distinct().groupBy(
        "league_id", "season"
    ).agg(F.count(F.lit(1)).alias("competitors"))
    teams = rows.select("league_id", "season", "team_id").distinct().groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("teams")
    )
    scheduled = contests.groupBy("league_id", "season").agg(F.count(F.lit(1)).alias("scheduled"))
    out = (
        scheduled.join(played, ["league_id", "season"], "left")
        .join(comps, ["league_id", "season"], "left")
        .join(teams, ["league_id", "season"], "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "league_id",
        "season",
        "scheduled",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("played", "result_rows", "competitors", "teams", "late_rows")],
    )


def replay_frontier(t: Tables, cutoff: dt.datetime) -> DataFrame:
    """Per league: the earliest period touched by rows received since ``cutoff``.

    new_rows counts those rows (repeats included); periods_to_replay counts the
    league's periods with results that are not earlier than that period.
    """
    contests = t.contests.select("contest_id", "league_id", "season", "round")
    rows = t.results.select("contest_id", "received_at").join(contests, "contest_id")
    fresh = rows.where(F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    frontier = fresh.groupBy("league_id").agg(
        F.min(F.struct(F.col("season"), F.col("round"))).alias("_p"), F.count(F.lit(1)).alias("new_rows")
    ).select("league_id", F.col("_p.season").alias("season"), F.col("_p.round").alias("round"), "new_rows")
    periods = rows.select("league_id", "season", "round").distinct()
    later = (
        periods.alias("p")
        .join(frontier.alias("f"), "league_id")
        .where(
            (F.col("p.season") > F.col("f.season"))
            | ((F.col("p.season") == F.col("f.season")) & (F.col("p.round") >= F.col("f.round")))
        )
        .groupBy("league_id")
        .agg(F.count(F.lit(1)).alias("periods_to_replay"))
    )
    return frontier.join(later, "league_id").select(
        "league_id", "season", "round", "new_rows", "periods_to_replay"
    )


def _alike(name: str):
    """What ids have in common that differ only by case or outer white space."""
    return F.lower(F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def id_repairs(results: DataFrame, competitors: DataFrame, teams: DataFrame) -> DataFrame:
    """Ids of results rows that no dimension row has, with the known id they stand for.

    ``known_id`` is set only when exactly one known id of the league is alike.
    NULL ids are left out.
    """
    known = competitors.select(F.lit("competitor").alias("kind"), "league_id", F.col("competitor_id").alias("known_id")).union(
        teams.select(F.lit("team"), "league_id", "team_id")
    ).distinct()
    written = (
        results.select("league_id", F.expr("stack(2, 'competitor', competitor_id, 'team', team_id) as (kind, written_id)"))
        .where("written_id is not null")
        .groupBy("kind", "league_id", "written_id").agg(F.count("*").alias("result_rows"))
        .join(known.withColumnRenamed("known_id", "written_id"), ["kind", "league_id", "written_id"], "left_anti")
    )
    candidates = known.groupBy("kind", "league_id", _alike("known_id").alias("_alike")).agg(
        F.count("known_id").alias("candidates"), F.min("known_id").alias("known_id")
    )
    return written.withColumn("_alike", _alike("written_id")).join(candidates, ["kind", "league_id", "_alike"], "left").select(
        "kind",
        "league_id",
        "written_id",
        "result_rows",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("known_id")).alias("known_id"),
    )


def repair_ids(results: DataFrame, repairs: DataFrame) -> DataFrame:
    """``results`` with known ids in place of the written ones; every row stays."""
    out = results
    for kind in ("competitor", "team"):
        key = f"{kind}_id"
        change = repairs.where((F.col("kind") == kind) & F.col("known_id").isNotNull())
        change = change.select("league_id", F.col("written_id").alias(key), F.col("known_id").alias("_known"))
        out = out.join(change, ["league_id", key], "left").withColumn(key, F.coalesce("_known", key)).drop("_known")
    return out.select(*results.columns)
