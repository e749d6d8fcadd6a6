"""Replaying the rating recurrence over whole leagues.

Each period depends non-linearly on the previous one, so no window or prefix
sum yields the ratings. Parallelism comes from leagues (independent pools),
contests within a period and pairs within a contest. Two physical routes give
identical ledgers:

* **league fold** (:func:`replay_by_league`): entries and ledger rows are
  shuffled by league, sorted by period and folded with NumPy as they stream
  through the leagues' task (``mapInPandas``), which holds a few periods at a
  time. One Spark job for all periods, however long a league's history is.
* **period loop** (:func:`replay_period_loop`): all selected leagues advance
  one period per step; each step is a distributed join/aggregate over that
  period's contests, with the rating state kept as a table in the checkpoint
  folder. Suits periods too large for one task.

:func:`rating_replay` sends a league through the fold only when the prepared rows of its
largest period fit ``cfg.max_fold_rows``; other leagues take the period loop. If the results
rows already show that all periods fit, the inputs go straight to the fold. Both kinds of ledger are written in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RatingConfig
from pitwall.functions import scoring
from pitwall.operators.fold import EARLIER, ENTRY, FOLD_COLUMNS, LEDGER_SCHEMA, fold_batches
from pitwall.operators.prepare import KINDS, LEDGER_COLUMNS, contest_periods, ledger_rows, rating_entries
from pitwall.session import new_work_dir
from pitwall.sources.tables import Tables

# Period-loop steps between writes of the full state table.
STATE_EVERY = 8

ENTRY_COLUMNS = ["league_id", "contest_id", "season", "round", "competitor_id", "team_id", "position"]
ROW_COLUMNS = ["kind", "league_id", "entity_id", "contest_id", "season", "round"]


SEED_SCHEMA = "kind string, league_id int, entity_id string, rating double"


def replay_by_league(
    entries: DataFrame,
    ledger: DataFrame,
    cfg: RatingConfig = DEFAULT,
    k_values=None,
    seeds: DataFrame | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Fold every league of the inputs as a stream of periods in one task; a task takes several leagues together.

    With ``k_values`` each league is replayed once per step size, as separate
    groups (k, league), and the output gains a leading ``k`` column.
    ``seeds`` (kind, league_id, entity_id, rating) is the state carried into
    the first replayed period, for resumed rating. With ``score_only`` the
    output has rows (league_id, pairs, sse) to be summed instead of ledger rows:
    the count and summed squared error of pre-contest win probabilities.
    """
    schema = "league_id int, pairs long, sse double" if score_only else LEDGER_SCHEMA.replace("kind string", "kind int")
    number = lambda kind, entity: F.xxhash64(F.lit(KINDS.index(kind)), "league_id", entity)
    numbers = F.when(F.col("kind") == "team", number("team", "entity_id")).otherwise(number("competitor", "entity_id"))
    kinds = F.when(F.col("kind") == "team", KINDS.index("team")).otherwise(KINDS.index("competitor"))
    # Numbers are never null, as pandas would turn them into floats.
    none = F.lit(0).cast("long")
    rows = entries.select(
        F.lit(ENTRY).alias("kind"), "league_id", "season", "round", "contest_id", F.lit(None).cast("string").alias("entity_id"),
        number("competitor", "competitor_id").alias("entity"), number("team", "team_id").alias("team"), "position",
        F.lit(None).cast("double").alias("rating"),
    )
    unplaced = {"team": none, "position": F.lit(None).cast("int")}
    ledger = ledger.select(*ROW_COLUMNS).withColumns({**unplaced, "entity": numbers, "rating": F.lit(None).cast("double")})
    rows = rows.unionByName(ledger.withColumn("kind", kinds).select(*FOLD_COLUMNS))
    if seeds is not None:
        # No season comes before this one.
        earlier = seeds.select("kind", "league_id", "entity_id", "rating").withColumns(
            {**unplaced, "entity": numbers, "season": F.lit(-(1 << 31)), "round": F.lit(0), "contest_id": none}
        )
        earlier = earlier.withColumns({"kind": F.lit(EARLIER), "entity_id": F.lit(None).cast("string")})
        rows = rows.unionByName(earlier.select(*FOLD_COLUMNS))
    group = ["league_id"]
    if k_values is not None:
        rows = rows.withColumn("k", F.explode(F.array(*[F.lit(float(k)) for k in k_values])))
        rows = rows.withColumns({"entity": F.xxhash64("entity", "k"), "team": F.xxhash64("team", "k")})
        group = ["k", "league_id"]
        schema = "k double, " + schema
    ordered = rows.repartition(*group).sortWithinPartitions("season", "round")
    folded = ordered.mapInPandas(lambda batches: fold_batches(batches, cfg, score_only), schema)
    if score_only:
        return folded
    return folded.withColumn("kind", F.element_at(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind") + 1))


def _numbered_periods(ledger: DataFrame) -> DataFrame:
    """Step number of each (league, season, round) holding ledger rows."""
    periods = ledger.select("league_id", "season", "round").distinct()
    order = Window.partitionBy("league_id").orderBy("season", "round")
    return periods.withColumn("step", F.row_number().over(order))


def _step(
    spark: SparkSession,
    entries: DataFrame,
    rows: DataFrame,
    state: DataFrame,
    cfg: RatingConfig,
) -> DataFrame:
    """Ledger rows of one period from the state before it."""
    comp_state = state.where(F.col("kind") == "competitor").select(
        "league_id", F.col("entity_id").alias("competitor_id"), F.col("rating").alias("cp")
    )
    team_state = state.where(F.col("kind") == "team").select(
        "league_id", F.col("entity_id").alias("team_id"), F.col("rating").alias("tp")
    )
    init = F.lit(cfg.initial)
    rated = (
        entries.join(comp_state, ["league_id", "competitor_id"], "left")
        .join(team_state, ["league_id", "team_id"], "left")
        .select(
            "league_id",
            "contest_id",
            "competitor_id",
            "team_id",
            "position",
            scoring.strength(F.coalesce("cp", init), F.coalesce("tp", init), cfg).alias("s"),
        )
    )
    mine = rated.alias("i")
    theirs = rated.alias("j")
    pairs = mine.join(
        theirs,
        (F.col("i.league_id") == F.col("j.league_id"))
        & (F.col("i.contest_id") == F.col("j.contest_id"))
        & (F.col("i.competitor_id") != F.col("j.competitor_id")),
    )
    scores = pairs.groupBy(
        F.col("i.league_id").alias("league_id"),
        F.col("i.contest_id").alias("contest_id"),
        F.col("i.competitor_id").alias("competitor_id"),
        F.col("i.team_id").alias("team_id"),
    ).agg(
        F.sum(scoring.outcome(F.col("i.position"), F.col("j.position"))).alias("actual"),
        F.sum(scoring.expectation(F.col("i.s"), F.col("j.s"), cfg)).alias("expected"),
    )
    scores = scores.withColumn("change", scoring.rating_change(F.col("actual"), F.col("expected"), cfg))

    def entity_means(kind: str, column: str) -> DataFrame:
        return scores.groupBy("league_id", "contest_id", F.col(column).alias("entity_id")).agg(
            F.avg("actual").alias("actual"),
            F.avg("expected").alias("expected"),
            F.avg("change").alias("change"),
        ).withColumn("kind", F.lit(kind))

    updates = entity_means("competitor", "competitor_id").unionByName(entity_means("team", "team_id"))
    priors = state.select("kind", "league_id", "entity_id", F.col("rating").alias("prior"))
    out = (
        rows.join(updates, ["kind", "league_id", "contest_id", "entity_id"], "left")
        .join(priors, ["kind", "league_id", "entity_id"], "left")
        .select(
            *ROW_COLUMNS,
            scoring.quantized(F.col("change"), cfg).alias("change"),
            scoring.quantized(F.coalesce("prior", init) + F.col("change"), cfg).alias("rating"),
            scoring.quantized(F.col("actual"), cfg).alias("actual"),
            scoring.quantized(F.col("expected"), cfg).alias("expected"),
        )
    )
    return out


def _advance(state: DataFrame, finished: DataFrame, cfg: RatingConfig) -> DataFrame:
    """State after a period: the closing row (highest contest_id) of each entity."""
    last = Window.partitionBy("kind", "league_id", "entity_id").orderBy(F.desc("contest_id"))
    closing = (
        finished.withColumn("_n", F.row_number().over(last))
        .where(F.col("_n") == 1)
        .select("kind", "league_id", "entity_id", "rating")
    )
    if not cfg.reset_on_gap:
        closing = closing.where(F.col("rating").isNotNull())
    keep = state.join(closing, ["kind", "league_id", "entity_id"], "left_anti")
    return keep.unionByName(closing)


def replay_period_loop(
    spark: SparkSession,
    entries: DataFrame,
    ledger: DataFrame,
    cfg: RatingConfig = DEFAULT,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Advance all leagues of the inputs one period per distributed step.

    Inputs are written once, partitioned by step, so each step's scan reads
    only its own period. Finished rows are written per step and the full state
    table every ``STATE_EVERY`` steps, under a fresh folder: lineage stays a few
    steps deep, a lost executor recomputes at most those steps, and a step's
    output folder is replaced as a whole, so a re-run step writes the same rows.
    """
    work = new_work_dir(spark, "period-loop")
    periods = _numbered_periods(ledger)
    stepped = {}
    for name, rows, columns in (("entries", entries, ENTRY_COLUMNS), ("rows", ledger, ROW_COLUMNS)):
        rows = rows.select(*columns).join(periods, ["league_id", "season", "round"])
        # Dealt by step and then by size, so that a large step is written by many tasks.
        rows.hint("rebalance", "step").write.partitionBy("step").parquet(f"{work}/{name}")
        stepped[name] = spark.read.schema(rows.schema).parquet(f"{work}/{name}")
    steps = periods.agg(F.max("step")).first()[0] or 0

    state_path = f"{work}/state-0"
    start = seeds.select("kind", "league_id", "entity_id", "rating") if seeds is not None else None
    if start is None:
        start = spark.createDataFrame([], SEED_SCHEMA)
    start.write.parquet(state_path)
    state = spark.read.schema(SEED_SCHEMA).parquet(state_path)
    for step in range(1, steps + 1):
        e = stepped["entries"].where(F.col("step") == step).select(*ENTRY_COLUMNS)
        r = stepped["rows"].where(F.col("step") == step).select(*ROW_COLUMNS)
        out_path = f"{work}/out/step={step}"
        _step(spark, e, r, state, cfg).write.mode("overwrite").parquet(out_path)
        finished = spark.read.schema(LEDGER_SCHEMA).parquet(out_path)
        state = _advance(state, finished, cfg)
        if step % STATE_EVERY == 0:
            # The state is a chain of (anti-join, union) over committed step
            # outputs; writing it every few steps keeps that chain short.
            state_path = f"{work}/state-{step}"
            state.write.parquet(state_path)
            state = spark.read.schema(SEED_SCHEMA).parquet(state_path)
    if steps == 0:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{work}/out").select(*LEDGER_COLUMNS)


def largest_periods(entries: DataFrame, ledger: DataFrame) -> dict:
    """Prepared rows (entries plus ledger rows) of each league's largest period; one small row per league."""
    period = ["league_id", "season", "round"]
    counts = entries.groupBy(*period).count().unionByName(ledger.groupBy(*period).count())
    counts = counts.groupBy(*period).agg(F.sum("count").alias("rows")).groupBy("league_id").agg(F.max("rows").alias("rows"))
    return {row["league_id"]: row["rows"] for row in counts.collect()}


def largest_period_bound(t: Tables) -> int:
    """No period of a league has more prepared rows than this: an entry and two ledger rows for each results row."""
    counts = t.results.groupBy("contest_id").count().join(contest_periods(t), "contest_id")
    counts = counts.groupBy("league_id", "season", "round").agg(F.sum("count").alias("rows"))
    return 3 * (counts.agg(F.max("rows")).first()[0] or 0)


def replay_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    return rating_entries(t), ledger_rows(t)


def stage_inputs(spark: SparkSession, entries: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write prepared entries and ledger rows once and read them back."""
    work = new_work_dir(spark, "prepared")
    entries.select(*ENTRY_COLUMNS).write.parquet(f"{work}/entries")
    ledger.select(*ROW_COLUMNS).write.parquet(f"{work}/rows")
    return (
        spark.read.schema(entries.select(*ENTRY_COLUMNS).schema).parquet(f"{work}/entries"),
        spark.read.schema(ledger.select(*ROW_COLUMNS).schema).parquet(f"{work}/rows"),
    )


def replay_rows(
    spark: SparkSession,
    entries: DataFrame,
    ledger: DataFrame,
    cfg: RatingConfig = DEFAULT,
    seeds: DataFrame | None = None,
    staged: bool = False,
) -> DataFrame:
    """Rate prepared entries and ledger rows, choosing a route per league.

    Leagues whose periods all have at most ``cfg.max_fold_rows`` prepared rows are
    folded; others go through the distributed period loop. The prepared
    inputs are written once to the checkpoint folder, so the size check (one
    small aggregate with a row per league) and the replay read them instead of
    preparing them twice; ``staged=True`` says the caller already did so.
    """
    if not staged:
        entries, ledger = stage_inputs(spark, entries, ledger)
    sizes = largest_periods(entries, ledger)
    hot = sorted(league for league, rows in sizes.items() if rows > cfg.max_fold_rows)
    if not hot:
        return replay_by_league(entries, ledger, cfg, seeds=seeds)
    is_hot = F.col("league_id").isin(hot)
    cool_seeds = seeds.where(~is_hot) if seeds is not None else None
    hot_seeds = seeds.where(is_hot) if seeds is not None else None
    folded = replay_by_league(entries.where(~is_hot), ledger.where(~is_hot), cfg, seeds=cool_seeds)
    looped = replay_period_loop(spark, entries.where(is_hot), ledger.where(is_hot), cfg, hot_seeds)
    return folded.unionByName(looped)


def rating_replay(spark: SparkSession, t: Tables, cfg: RatingConfig = DEFAULT) -> DataFrame:
    """Both ledgers: every (kind, league, entity, contest) row with its measures.

    The result is lazy; callers that reuse it should commit it with
    :func:`commit_ledgers`.
    """
    if largest_period_bound(t) <= cfg.max_fold_rows:
        # No need to write the inputs to count them, nor to shuffle them for repeats: the fold sees to those.
        return replay_by_league(rating_entries(t, repeats=True), ledger_rows(t, repeats=True), cfg)
    return replay_rows(spark, *replay_inputs(t), cfg)


def commit_ledgers(spark: SparkSession, ledgers: DataFrame, path: str | None = None) -> DataFrame:
    """Write both ledgers in one job (one commit) and read them back."""
    path = path or new_work_dir(spark, "ledgers")
    ledgers.select(*LEDGER_COLUMNS).write.partitionBy("kind").parquet(path)
    return read_ledgers(spark, path)


def read_ledgers(spark: SparkSession, path: str) -> DataFrame:
    """Committed ledgers; the declared schema also covers ledgers without rows."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)
