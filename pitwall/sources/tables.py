"""Declared schemas of the five source tables and a validating loader.

A results feed delivers competitors, teams, series, contests and results as
one Parquet table each. Every job reads them through :func:`load_tables`, which
checks each declared column for presence and type and then selects exactly the
declared columns, so later plans prune unused ones down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPETITORS = T.StructType(
    [
        T.StructField("competitor_id", T.StringType()),
        T.StructField("league_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("permanent_number", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("nationality", T.StringType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.StringType()),
        T.StructField("league_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country_id", T.StringType()),
        T.StructField("founded", T.IntegerType()),
    ]
)

SERIES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("league_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country_id", T.StringType()),
    ]
)

# Session dates the contest dimension drops as obsolete.
SESSION_DATES = [
    "pre_qualifying_date",
    "free_practice_4_date",
    "qualifying_1_date",
    "qualifying_2_date",
    "warming_up_date",
]

CONTESTS = T.StructType(
    [
        T.StructField("contest_id", T.LongType()),
        T.StructField("league_id", T.IntegerType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("official_name", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("scheduled_laps", T.IntegerType()),
        T.StructField("course_length_km", T.DoubleType()),
        *[T.StructField(name, T.DateType()) for name in SESSION_DATES],
        T.StructField("qualifying_date", T.DateType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("contest_id", T.LongType()),
        T.StructField("league_id", T.IntegerType()),
        T.StructField("competitor_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("position_text", T.StringType()),
        T.StructField("shared", T.BooleanType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("gap_millis", T.LongType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("reason_retired", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "competitors": COMPETITORS,
    "teams": TEAMS,
    "series": SERIES,
    "contests": CONTESTS,
    "results": RESULTS,
}

RESULT_COLUMNS = [f.name for f in RESULTS.fields]


class SchemaError(ValueError):
    """A source table lacks a declared column or has it with another type."""


@dataclass(frozen=True)
class Tables:
    """The five source tables of one snapshot, with declared columns only."""

    results: DataFrame
    contests: DataFrame
    competitors: DataFrame
    teams: DataFrame
    series: DataFrame

    def replace(self, **changes) -> "Tables":
        values = {**self.__dict__, **changes}
        return Tables(**values)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``df``; fail on a missing or mistyped one."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet table and conform it to its declared schema."""
    return conform(spark.read.parquet(path), SCHEMAS[table], table)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read ``<data_dir>/<table>.parquet`` for all five source tables."""
    data_dir = data_dir.rstrip("/")
    frames = {name: read_table(spark, f"{data_dir}/{name}.parquet", name) for name in SCHEMAS}
    return Tables(**frames)


def tables_from_frames(**frames: DataFrame) -> Tables:
    """Conform in-memory DataFrames (for example built by a test) to the schemas."""
    return Tables(**{name: conform(frames[name], SCHEMAS[name], name) for name in SCHEMAS})


def source_version(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Changes whenever a source file of the folder is added, removed or rewritten.

    Lists the files: one row for each, and none of their content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = files.load([f"{data_dir.rstrip('/')}/{name}.parquet" for name in SCHEMAS])
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
