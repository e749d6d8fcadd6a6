import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators.prepare import ledger_rows
from pitwall.session import new_work_dir
from pitwall.sources import sinks
from pitwall.sources.tables import RESULTS, SchemaError, conform, load_tables


def test_conform_rejects_missing_and_mistyped_columns(spark, sf_small):
    results = spark.read.parquet(f"{sf_small}/results.parquet")
    with pytest.raises(SchemaError, match="missing column position"):
        conform(results.drop("position"), RESULTS, "results")
    with pytest.raises(SchemaError, match="column grid is bigint"):
        conform(results.withColumn("grid", F.col("grid").cast("long")), RESULTS, "results")


def test_snapshot_load_commits_only_complete_loads(spark, sf_small, tmp_path):
    base = new_work_dir(spark, "test-base")
    loaded = sinks.snapshot_load(spark, sf_small, base)
    source = spark.read.parquet(f"{sf_small}/results.parquet")
    assert loaded.count() == source.count()
    assert loaded.exceptAll(source).count() == 0 and source.exceptAll(loaded).count() == 0
    first = sinks.current_version(spark, base)
    assert spark.read.parquet(f"{first}/competitor_ledger").count() == (
        ledger_rows(load_tables(spark, sf_small)).where(F.col("kind") == "competitor").count()
    )
    # A snapshot whose results table lacks a column fails and leaves the
    # committed version in place.
    broken = tmp_path / "broken"
    broken.mkdir()
    for name in ("competitors", "teams", "series", "contests"):
        os.symlink(f"{sf_small}/{name}.parquet", broken / f"{name}.parquet")
    source.drop("points").write.parquet(str(broken / "results.parquet"))
    with pytest.raises(SchemaError):
        sinks.snapshot_load(spark, str(broken), base)
    assert sinks.current_version(spark, base) == first


def test_ledger_merge_sets_matches_even_to_null_and_adds_nothing(spark):
    target = spark.createDataFrame(
        [(1, "a", 10, 1.0, 1000.0, 1.0, 1.0), (1, "b", 10, None, None, None, None), (1, "c", 10, 2.0, 1002.0, 2.0, 0.0)],
        "league_id int, competitor_id string, contest_id bigint, change double, rating double, actual double, expected double",
    )
    updates = spark.createDataFrame(
        [(1, "a", 10, None, None, None, 0.5), (1, "b", 10, 0.5, 1000.5, 1.0, 0.5), (1, "z", 10, 9.0, 9.0, 9.0, 9.0)],
        "league_id int, competitor_id string, contest_id bigint, change double, rating double, actual double, expected double",
    )
    merged = {r["competitor_id"]: tuple(r)[3:] for r in sinks.ledger_merge(target, updates, ["league_id", "competitor_id", "contest_id"]).collect()}
    assert merged == {
        "a": (None, None, None, 0.5),
        "b": (0.5, 1000.5, 1.0, 0.5),
        "c": (2.0, 1002.0, 2.0, 0.0),
    }


def test_publish_tables_writes_six_tables_and_registers_views(spark, sf_small):
    from pitwall.operators.stored_ratings import replayed_ledgers

    t = load_tables(spark, sf_small)
    out = new_work_dir(spark, "test-serving")
    counts = {r["table_name"]: r["row_count"] for r in sinks.publish_tables(spark, t, replayed_ledgers(spark, sf_small), out).collect()}
    assert set(counts) == {"competitors", "teams", "results", "contests", "competitor_ledger", "team_ledger"}
    assert counts["results"] == t.results.count()
    assert spark.table("competitor_ledger").count() == counts["competitor_ledger"]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        spark.table("competitor_ledger").where(F.col("season") == 2001).explain()
    assert "PartitionFilters: [isnotnull(season" in buf.getvalue()
