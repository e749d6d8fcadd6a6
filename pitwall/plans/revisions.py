"""Published ratings that later results have changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.incremental import from_frontier, tables_from, touched_frontier
from pitwall.operators.ledger_store import LedgerStore
from pitwall.operators.prepare import LEDGER_KEY
from pitwall.operators.replay import replay_inputs, replay_rows
from pitwall.session import new_work_dir
from pitwall.sources.tables import Tables

#: Smallest change of a rating that counts.
TOLERANCE = 1e-6


def ledger_revisions(t: Tables, store: LedgerStore, since: datetime) -> DataFrame:
    """Rows of ``store`` that are new or rated differently than before ``since``, in contests rated by then.

    Both states of knowledge agree up to the first period that a late row touches. Only
    from there on is each league rated again with the rows received by ``since``, starting
    from the stored state.
    """
    late = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    frontier = touched_frontier(t, t.results.where(late))
    path = new_work_dir(store.spark, "revised-from")
    frontier.write.parquet(path)
    frontier = store.spark.read.schema(frontier.schema).parquet(path)
    known = tables_from(t.replace(results=t.results.where(~late)), frontier)
    before = replay_rows(store.spark, *replay_inputs(known), store.cfg, store.state_before(frontier))
    path = new_work_dir(store.spark, "ledgers-before")
    before.write.parquet(path)
    before = store.spark.read.schema(before.schema).parquet(path)
    old = before.select(*LEDGER_KEY, F.col("rating").alias("rating_before"), F.lit(True).alias("_known"))
    after = from_frontier(store.ledgers(), frontier).join(before.select("contest_id").distinct(), "contest_id", "left_semi")
    both = after.withColumnRenamed("rating", "rating_after").join(old, LEDGER_KEY, "left")
    is_new = F.col("_known").isNull()
    moved = F.abs(F.col("rating_after") - F.col("rating_before")) > TOLERANCE
    unlike = F.col("rating_after").isNull() != F.col("rating_before").isNull()
    changed = both.withColumn("is_new", is_new).where(is_new | unlike | F.coalesce(moved, F.lit(False)))
    return changed.select(*LEDGER_KEY, "season", "round", "is_new", "rating_before", "rating_after")
