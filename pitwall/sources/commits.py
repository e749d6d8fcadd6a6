"""Commit markers: small append-only files that name the current version of something.

A job writes a new version first and its marker last. Readers follow the marker with
the greatest name, so they never see a version that is half written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def commit(spark: SparkSession, folder: str, name: str, value: str) -> None:
    """Make ``value`` current under ``folder``, unless a marker with a greater name exists."""
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.text(f"{folder}/{COMMITS}/{name}")


def newest(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """Name and value of the newest marker, or None before the first commit."""
    try:
        markers = spark.read.text(f"{folder}/{COMMITS}/*")
    except AnalysisException:
        return None
    row = markers.select(F.element_at(F.split(F.input_file_name(), "/"), -2).alias("name"), "value").orderBy(F.desc("name")).first()
    return tuple(row) if row else None
