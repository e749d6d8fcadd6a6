"""Mixing sources to target weights along a time-varying curriculum.

Sources, in code-point order with null last, take the weights in turn. Together
they get as many words as the documents hold. A source's target stops at a
multiple of its size and the excess is shared by weight among the others.

Over the run (time 0 to 1) the share of a source follows a straight schedule,
``1 + slope * (2 * time - 1)``. Its integral says how many of the source's words
are due by any time. The documents of a source lie end to end in a scrambled but
fixed order, repeated when the target exceeds the source. Inverting the integral
at a document's first word gives its time, and the demand of all sources up to
that time gives its position in the training run, in words.

A null or empty text has size 0 and is never taken. Repeated rows are mixed as
documents of their own. Other columns stay, whatever their names; only those that a
function says it adds are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage

WEIGHTS = (5.0, 2.0, 1.0)
#: Schedule slopes, taken in turn like the weights: heavy sources come late, light ones early.
SLOPES = (0.5, 0.0, -0.5)
MAX_REPEATS = 3
#: Documents placed by one task at a time.
BLOCK_ROWS = 10_000
#: Most sources whose table is sent to every task; with more, Spark picks the join.
BROADCAST_SOURCES = 100_000

PLANNED = ["size", "source_size", "target", "taken", "uses"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: _source, n_docs, source_size, weight, slope and target.

    ``sizes`` has _source and size. Only the table of sources, one narrow row
    each, is numbered in one task.
    """
    sources = sizes.groupBy("_source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), (F.col("_no") % len(values) + 1).cast("int"))
    sources = stage(sources.withColumn("_no", turn).withColumns({"weight": pick(weights), "slope": pick(slopes)}), "sources")
    limit = F.col("source_size") * max_repeats
    level = 0.0  # words for a weight of 1
    while True:
        capped = F.col("weight") * level >= limit
        free, used, total = sources.agg(
            F.sum(F.when(~capped, F.col("weight"))), F.sum(F.when(capped, limit).otherwise(0)), F.sum("source_size")
        ).first()
        after = (total - used) / free if free else level
        if after <= level:
            break
        level = after
    return sources.withColumn("target", F.least(F.col("weight") * level, limit.cast("double")))


def _planned(docs: DataFrame, weights: tuple[float, ...], slopes: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Every row of ``docs`` as one struct, ``row``, beside the columns of ``PLANNED``."""
    sized = docs.select(F.struct("*").alias("row")).withColumns(
        {"size": word_count(F.col("row.text")), "_source": F.col("row.source"), "_place": F.xxhash64("row.doc_id")}
    )
    sources = source_targets(sized.select("_source", "size"), weights, slopes, max_repeats)
    n_sources, n_docs, steady, growing = sources.agg(
        F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0)), F.sum(F.col("target") * (1 - F.col("slope"))), F.sum(F.col("target") * F.col("slope"))
    ).first()
    blocks = max(1, -(-n_docs // BLOCK_ROWS))
    known = sources.select(F.col("_source").alias("_s"), "_no", "slope", "source_size", "target")
    known = F.broadcast(known) if n_sources <= BROADCAST_SOURCES else known
    # The order of a source's documents is that of their scrambled ids; blocks are ranges of it.
    block = F.floor((F.shiftright("_place", 33) + float(1 << 30)) / float(1 << 31) * blocks).cast("int")
    rows = (
        sized.withColumn("_block", block)
        .join(known, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s", "_source")
    )
    ahead = Window.partitionBy("_no").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("_no", "_block").agg(F.sum("size").alias("_words"))
        .select("_no", "_block", F.coalesce(F.sum("_words").over(ahead), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy("_no", "_block").orderBy("_place", "row.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(before, ["_no", "_block"]).withColumn("offset", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    uses = F.array(*(F.struct(_position(k, steady or 0.0, growing or 0.0).alias("position"), _words_of_repeat(k).alias("words")) for k in range(max_repeats)))
    rows = rows.withColumn("uses", F.filter(uses, lambda use: use["words"] > 0))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda n, use: n + use["words"])
    return rows.withColumn("taken", taken).select("row", *PLANNED)


def _words_of_repeat(k: int) -> Column:
    """Words taken from the document when its source is gone through for the k-th time (from 0)."""
    left = F.round("target").cast("long") - F.col("offset") - F.col("source_size") * k
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")


def _position(k: int, steady: float, growing: float) -> Column:
    """Words that all sources are due to have given when the document's k-th use begins.

    ``steady`` and ``growing`` are the factors of t and t^2 in the demand of all sources up to time t.
    """
    slope, due = F.col("slope"), F.try_divide(F.col("offset") + F.col("source_size") * k, F.col("target"))
    # The time at which the schedule's integral, (1 - slope) * t + slope * t^2, reaches the share due.
    root = F.sqrt(F.greatest((1 - slope) ** 2 + 4 * slope * due, F.lit(0.0)))
    time = F.when(slope == 0, due).otherwise(F.try_divide(slope - 1 + root, 2 * slope))
    return F.lit(steady) * time + F.lit(growing) * time**2


def _unpacked(docs: DataFrame, without: list[str]) -> list[Column]:
    return [F.col("row")[name].alias(name) for name in docs.columns if name not in without]


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` (doc_id, text, source) with size, source_size, target, taken and uses.

    ``uses`` lists each use of the document: its position in the training run and
    the words taken. ``taken`` is their sum; only the last document of a source is
    taken in part.
    """
    return _planned(docs, weights, slopes, max_repeats).select(*_unpacked(docs, PLANNED), *PLANNED)


def training_order(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` as the training run reads them, sorted by position.

    One row for each time a document is used, with words_used (less than its
    size for the last document of a source) and position.
    """
    used = stage(_planned(docs, weights, slopes, max_repeats).select("row", F.explode("uses").alias("use")), "mix")
    return used.orderBy("use.position", "row.doc_id").select(
        *_unpacked(docs, ["words_used", "position"]), F.col("use.words").alias("words_used"), F.col("use.position").alias("position")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from every document, and where in the training run.

    Documents come in the order of their first use; unused ones are last.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    positions = F.transform("uses", lambda use: use["position"]).alias("positions")
    plan = stage(plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", positions), "mix-plan")
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
