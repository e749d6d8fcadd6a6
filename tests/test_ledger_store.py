"""Layers of stored ledgers: what a commit writes, leaves alone and reads."""

import contextlib
import io
import os
from pitwall.operators.replay import rating_replay
from pitwall.session import home_dir
from pitwall.sources import sinks
from pitwall.sources.tables import SCHEMAS, source_version
from tests.builders import snapshot


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files}


def _both(a, b):
    return a.replace(**{name: getattr(a, name).unionByName(getattr(b, name)) for name in SCHEMAS})


def test_a_second_empty_ledger_replaces_the_first(spark):
    folder = home_dir(spark, "test-ledger", "some/feed")
    for rounds, rows in (([["a/X:1", "b/Y:2"]], 2), ([["a/X:1", "b/Y:2"], ["a/X:1"]], 3)):
        sinks.write_empty_ledger(spark, snapshot(spark, rounds), "competitor", folder)
        assert spark.read.parquet(sinks.current_version(spark, folder)).count() == rows


def test_source_version_counts_files(spark, sf_small):
    assert source_version(spark, sf_small)[0] == len(SCHEMAS)
