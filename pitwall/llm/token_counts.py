"""Exact token length histogram and what it says about every context limit.

Documents are encoded whole and only their lengths are kept. The histogram has
one row for each length, so totals, quantiles and truncated totals for any
context limit come from running sums over it.

A null or empty text has length 0. Repeated rows count each time. Without
documents the result is empty.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage

#: How text is cut into pieces before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths summed by one task at a time.
BLOCK = 4096

_encodings: dict[str, object] = {}


def encoding(path: str):
    """The byte-pair encoding of a rank file, read once in each process."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def token_lengths(docs: DataFrame, ranks: str) -> DataFrame:
    """(n_tokens) of every row's text under the encoding in the file ``ranks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            yield pa.record_batch({"n_tokens": pa.array([len(encode(t.as_py() or "")) for t in batch["text"]], pa.int64())})

    return docs.select("text").mapInArrow(run, "n_tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """For each length that occurs, what a context limit of that many tokens keeps.

    n_docs and n_tokens count the documents of exactly this length; docs_within
    and share_within those that fit; total_tokens is the corpus total and
    kept_tokens what remains when longer documents are cut at the limit.
    """
    histogram = stage(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).withColumn("_block", F.floor(F.col("n_tokens") / BLOCK)),
        "length-histogram",
    )
    blocks = histogram.groupBy("_block").agg(F.sum("n_docs").alias("_d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("_t"))
    # One row for each block of lengths: the longest document bounds this table.
    later = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_longer"),
        F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_longer_tokens"),
        F.sum("_d").over(everything).alias("_docs"),
        F.sum("_t").over(everything).alias("total_tokens"),
    )
    above = Window.partitionBy("_block").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("_longer") + F.coalesce(F.sum("n_docs").over(above), F.lit(0))
    longer_tokens = F.col("_longer_tokens") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(above), F.lit(0))
    return (
        histogram.join(blocks, "_block").withColumns({"_l": longer, "_lt": longer_tokens})
        .select(
            F.col("n_tokens").alias("context_limit"),
            "n_docs",
            (F.col("n_docs") * F.col("n_tokens")).alias("n_tokens"),
            (F.col("_docs") - F.col("_l")).alias("docs_within"),
            ((F.col("_docs") - F.col("_l")) / F.col("_docs")).alias("share_within"),
            "total_tokens",
            (F.col("total_tokens") - F.col("_lt") + F.col("_l") * F.col("n_tokens")).alias("kept_tokens"),
        )
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Context-limit table of all documents; TOKENIZER_DIR names the folder of the rank files."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return context_limits(token_lengths(read(spark, folder, "documents"), ranks))
