"""Many small values dealt out in few rows: arrays packed by bucket.

A task that would send millions of narrow rows packs them into one binary row for
each bucket instead. ``groupBy("bucket").applyInArrow`` then brings a bucket's
parts together. There are a few buckets for each of the session's shuffle
partitions, so that partitions come out even.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(bucket: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that has values; their order within a bucket is kept."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    pack = lambda x: pa.array([x[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary())
    return pa.record_batch({"bucket": full.astype(np.int32)} | {name: pack(x[order]) for name, x in columns.items()})


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All values of a packed column."""
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)
