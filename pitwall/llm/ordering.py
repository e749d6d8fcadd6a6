"""Neighbours in a global order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stage


def with_next(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` (one per ``key``) with the next larger key as ``name``; the last gets the first.

    Rows are dealt into ranges of the key. Only one row per range is looked at in
    a single task.
    """
    ranged = stage(rows.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), "ranges")
    following = Window.orderBy("_range").rowsBetween(1, 1)
    heads = ranged.groupBy("_range").agg(F.min(key).alias("_head"))
    heads = heads.select("_range", F.coalesce(F.first("_head").over(following), F.min("_head").over(Window.partitionBy(F.lit(1)))).alias("_after"))
    inside = F.lead(key).over(Window.partitionBy("_range").orderBy(key))
    return ranged.withColumn(name, inside).join(heads, "_range").withColumn(name, F.coalesce(name, "_after")).drop("_range", "_after")
