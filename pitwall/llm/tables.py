"""Reading the corpus tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from the written table, so a lost executor costs only the
    tasks it ran. The declared schema is kept, which also covers empty results.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
