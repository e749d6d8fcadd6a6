"""Exact copies of documents, found by ever closer looks at ever fewer of them.

Documents are grouped by length, then by a hash of their beginning, then by a hash of
everything. A document leaves the search as soon as nothing shares its group, and only
those left at the end have their whole content hashed. Texts are never shuffled: what
a step has found reaches the next one as a bitmap of fixed size, which can let a
document through in vain but never loses one.

Texts are equal when they are identical after each run of ASCII white space is replaced by
one space. A null text counts as empty, and empty texts equal each other. Rows without a
doc_id are copies like others; a group of only such rows has no keep_id and keeps them
all, as nothing tells them apart. Rows that repeat a doc_id are marked alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage

#: Characters hashed for the second look.
HEAD_CHARS = 256
#: Bits of a bitmap: 8 MB, however many groups it stands for.
BITMAP_BITS = 1 << 26
COLUMNS = ["keep_id", "group_size", "kept"]


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _spot(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITMAP_BITS)) + 1


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """A bitmap of the keys that two or more ``rows`` have, in slices."""
    spot = _spot(*map(F.col, key))
    groups = rows.groupBy(*key).agg(F.sum("rows").alias("rows")).where("rows > 1")
    slices = groups.groupBy(F.bitmap_bucket_number(spot).alias("slice"))
    return stage(slices.agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")), "shared-keys")


def _mark(rows: DataFrame, shared: DataFrame, *key: str) -> DataFrame:
    """``rows`` with a boolean ``_shared``: false only if no other row has the same key."""
    spot = _spot(*map(F.col, key))
    position = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    # The broadcast side never exceeds BITMAP_BITS / 8 bytes.
    return (
        rows.withColumn("slice", F.bitmap_bucket_number(spot))
        .join(F.broadcast(shared), "slice", "left")
        .withColumn("_shared", hit)
        .drop("slice", "bits")
    )


def find_exact_copies(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each row's doc_id with keep_id, group_size and kept; ``keep`` names columns to carry along.

    keep_id is the smallest doc_id among equal texts, group_size counts their rows, and
    kept tells whether this row is the one that stays.
    """
    carried = F.struct("doc_id", *[F.col(c) for c in keep or []]).alias("row")
    text = normalised(F.col("text"))
    looks = docs.select(carried, text.alias("text")).select(
        "row", "text", F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, HEAD_CHARS)).alias("head")
    )
    sizes = stage(looks.groupBy("length", "head").agg(F.count("*").alias("rows")), "lengths")
    by_length = _shared(sizes, "length")
    by_head = _shared(_mark(sizes, by_length, "length").where("_shared"), "length", "head")
    hashed = _mark(looks, by_head, "length", "head").select("row", F.when(F.col("_shared"), F.sha2("text", 256)).alias("hash"))
    hashed = stage(hashed, "hashed")
    alone = hashed.where("hash is null").select(
        "row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    # Written first, so that both sides of the join are plain tables and a huge group can be split.
    groups = stage(
        hashed.where("hash is not null").groupBy("hash").agg(F.min("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "groups",
    )
    together = hashed.where("hash is not null").join(groups, "hash").select("row", "keep_id", "group_size")
    found = alone.unionByName(together)
    return found.select("row.*", "keep_id", "group_size", F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document, with the hash of its normalised text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    hashed = docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    return find_exact_copies(hashed, ["text_sha256"]).select("doc_id", *COLUMNS, "text_sha256")
