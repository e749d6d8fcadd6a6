"""Base tables, serving tables and ledger upserts.

Base tables are loaded into versioned folders. A load writes every table of a
new version first and only then appends a commit marker; readers resolve the
newest committed version, so a failed load never touches the tables readers
see. Markers are append-only files, never overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.prepare import MEASURES, contest_dimension, empty_ledger
from pitwall.sources import commits
from pitwall.sources.tables import SCHEMAS, Tables, load_tables, read_table

def write_empty_ledger(spark: SparkSession, t: Tables, kind: str, base_dir: str) -> DataFrame:
    """Write the empty ledger of one kind as the current version under ``base_dir`` and read it back."""
    rows = empty_ledger(t, kind)
    version = f"{base_dir}/v-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(version)
    commit_version(spark, base_dir, version)
    return spark.read.schema(rows.schema).parquet(version)


def commit_version(spark: SparkSession, base_dir: str, version_dir: str) -> None:
    """Make ``version_dir`` the current version under ``base_dir``."""
    commits.commit(spark, base_dir, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", version_dir)


def current_version(spark: SparkSession, base_dir: str) -> str:
    """Folder of the newest committed version under ``base_dir``."""
    found = commits.newest(spark, base_dir)
    if found is None:
        raise FileNotFoundError(f"no committed version under {base_dir}")
    return found[1]


def read_base(spark: SparkSession, version_dir: str) -> Tables:
    frames = {name: read_table(spark, f"{version_dir}/{name}", name) for name in SCHEMAS}
    return Tables(**frames)


def snapshot_load(spark: SparkSession, source_dir: str, base_dir: str) -> DataFrame:
    """Replace the base tables with full copies of a snapshot.

    The five tables are read with their declared schemas (a missing column or
    wrong type fails before anything is written), copied unchanged into a new
    version folder together with both empty ledgers, and committed last. An
    unreadable file fails its copy job, so no commit marker is written and the
    previous version stays current. Returns the loaded results table.
    """
    t = load_tables(spark, source_dir)
    version = f"{base_dir}/v-{uuid.uuid4().hex[:12]}"
    for name in SCHEMAS:
        getattr(t, name).write.parquet(f"{version}/{name}")
    loaded = read_base(spark, version)
    for kind in ("competitor", "team"):
        empty_ledger(loaded, kind).write.parquet(f"{version}/{kind}_ledger")
    commit_version(spark, base_dir, version)
    return read_table(spark, f"{version}/results", "results")


def publish_tables(spark: SparkSession, t: Tables, ledgers: DataFrame, out_dir: str) -> DataFrame:
    """Write the six serving tables, register them as views, return row counts.

    Dimensions and results are full copies; ``contests`` is the contest
    dimension; both ledgers are partitioned by season so season reports
    prune partitions.
    """
    tables = {
        "competitors": t.competitors,
        "teams": t.teams,
        "results": t.results,
        "contests": contest_dimension(t),
    }
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}")
    for kind in ("competitor", "team"):
        rows = ledgers.where(F.col("kind") == kind).select(
            "league_id",
            F.col("entity_id").alias(f"{kind}_id"),
            "contest_id",
            "season",
            "round",
            *MEASURES,
        )
        # Dealt by season and then by size: a small season is one file, a large one has as many tasks as it needs.
        rows.hint("rebalance", "season").write.partitionBy("season").parquet(f"{out_dir}/{kind}_ledger")
        tables[f"{kind}_ledger"] = rows
    counts = []
    for name in tables:
        df = spark.read.schema(tables[name].schema).parquet(f"{out_dir}/{name}")
        df.createOrReplaceTempView(name)
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def ledger_merge(target: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Upsert: matching target rows take the update's four measures, even NULLs.

    Other target rows keep theirs and unmatched updates add no row, so the
    result has exactly the target's rows. A left join plus a match flag, not
    ``coalesce``, so a matched NULL overwrites.
    """
    keys = list(keys)
    incoming = updates.select(
        *keys, *[F.col(m).alias(f"_new_{m}") for m in MEASURES], F.lit(True).alias("_matched")
    )
    merged = target.join(incoming, keys, "left")
    matched = F.col("_matched").isNotNull()
    return merged.select(
        *[c for c in target.columns if c not in MEASURES],
        *[F.when(matched, F.col(f"_new_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES],
    ).select(*target.columns)


def rewrite_ledger(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    """Store a merged ledger as a new table and read it back."""
    merged.write.parquet(path)
    return spark.read.parquet(path)
