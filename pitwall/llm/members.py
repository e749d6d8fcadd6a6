"""A fixed-size filter that keeps rows which can't match out of a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.tokens import mix

BITS = 22


def _spots(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)


def member_filter(ids: DataFrame) -> np.ndarray:
    """A filter for the values of ``ids``, a DataFrame with one long column.

    It takes half a megabyte whatever the number of ids. With very many it lets
    more others through, which costs time but no result: a join must follow.
    """

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"spot": np.unique(_spots(np.asarray(batch.column(0).drop_null()))).astype(np.int32)})

    # At most 1 << BITS small numbers reach the driver.
    found = ids.mapInArrow(spots, "spot int").distinct().toArrow()
    bits = np.zeros(1 << BITS, bool)
    bits[np.asarray(found["spot"])] = True
    return np.packbits(bits)


def may_hold(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be among those the filter was built from."""
    spots = _spots(ids)
    return (bits[spots >> 3] >> (7 - (spots & 7)).astype(np.uint8)) & 1 == 1
