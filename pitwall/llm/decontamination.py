"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A test item is short and a document may be long, so whole documents have little
in common with an item even when they contain it. Documents are therefore cut
into blocks of a fixed number of shingles, and items longer than a block into
overlapping pieces. Each block and piece is signed by the smallest of its shingle
hashes under several hash functions. Pieces are partitioned by size, and every
partition uses as many functions as keep the chance of missing a contained piece
below ``MISS``. Documents that agree with an item in one signature value are
candidates, and each is verified on its whole text: it holds an item when it has
at least ``containment`` of the item's distinct shingles.

An item of a single shingle is found by an exact join on it. Items with fewer words
than a shingle have one of all their words and are compared with runs of as many
words.

Only DataFrame functions are used. Null or empty texts have no shingle and are never
found. Repeated rows count once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Shingles in a document block.
BLOCK = 16
#: Largest chance that no signature value of a contained piece agrees.
MISS = 1e-3
#: Item signature rows sent to every task at a time; more go in several rounds.
BROADCAST_ROWS = 500_000


def word_hashes(text: Column) -> Column:
    """A hash for each word of the lower-cased text."""
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", "     ")
    return F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_rows(texts: DataFrame, keys: list[str], size: int = SHINGLE_WORDS) -> DataFrame:
    """(keys, at, shingle) for every run of ``size`` words of ``texts`` (keys, text)."""
    rows = texts.select(*keys, word_hashes(F.col("text")).alias("_w"))
    # The outer form, as Spark would tokenise twice to filter out empty arrays before the plain one.
    rows = rows.select(*keys, "_w", F.posexplode_outer("_w").alias("at", "_first"))
    parts = [F.col("_first"), *(F.get("_w", F.col("at") + k) for k in range(1, size))]
    return rows.where((F.col("at") <= F.size("_w") - size) | (F.col("at") == 0)).select(*keys, "at", F.xxhash64(*parts).alias("shingle"))


def _functions(piece_size: int, containment: float, block: int) -> int:
    """Hash functions needed to find a piece of that many shingles, two at least, in some block."""
    # At worst the piece lies half in one block and half in the next.
    shared = max(1, math.ceil(containment * min(piece_size, block) / 2))
    likeness = shared / (block + piece_size - shared)
    return math.ceil(math.log(MISS) / math.log(1 - likeness) / 2)


def _find_single(docs: DataFrame, singles: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc_id, item_id, containment) for the items (item_id, shingle, n_words) of one shingle."""
    found = None
    for n in lengths:
        wanted = singles.where(F.col("n_words") == n).select("shingle", "item_id")
        hits = shingle_rows(docs, ["doc_id"], n).join(wanted, "shingle").select("doc_id", "item_id")
        found = hits if found is None else found.union(hits)
    return found.distinct().withColumn("containment", F.lit(1.0))


def find_items(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, containment: float = CONTAINMENT, block: int = BLOCK) -> DataFrame:
    """(doc_id, item_id, containment) for every item (item_id, text) that a document (doc_id, text) contains."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    item_shingles = stage(shingle_rows(items.where("item_id is not null"), ["item_id"], size).distinct(), "item-shingles")
    n_words = items.select("item_id", F.least(F.size(word_hashes(F.col("text"))), F.lit(size)).alias("n_words")).where("n_words > 0")
    singles = item_shingles.groupBy("item_id").agg(F.min("shingle").alias("shingle"), F.max("shingle").alias("_last")).where("shingle = _last")
    singles = stage(singles.join(n_words, "item_id").select("item_id", "shingle", "n_words").distinct(), "single-shingle-items")
    lengths = sorted(r[0] for r in singles.select("n_words").distinct().collect())  # at most ``size`` numbers
    if lengths:
        item_shingles = stage(item_shingles.join(singles, "item_id", "left_anti"), "longer-items")
    # Pieces of two blocks, one starting at every block: any block inside an item lies in one of them.
    pieces = item_shingles.withColumn("_p", F.floor(F.col("at") / block))
    pieces = pieces.withColumn("_p", F.explode(F.array(F.col("_p"), F.greatest(F.col("_p") - 1, F.lit(0))))).distinct()
    bounds = [block // 2, block, 2 * block]
    needed = {b: _functions(max(2, low + 1), containment, block) for low, b in zip([0, *bounds], bounds)}
    seeds = range(max(needed.values()))
    least = lambda: [F.min(F.xxhash64("shingle", F.lit(i))).alias(f"_{i}") for i in seeds]
    values = lambda: F.posexplode(F.array(*(F.col(f"_{i}") for i in seeds))).alias("_i", "_v")
    count = F.count("*").alias("_n")
    use = F.lit(needed[bounds[-1]])
    for b in reversed(bounds[:-1]):
        use = F.when(F.col("_n") <= b, needed[b]).otherwise(use)
    signed = stage(pieces.groupBy("item_id", "_p").agg(count, *least()).select("item_id", use.alias("_use"), values()).where("_i < _use").select("_i", "_v", "item_id").distinct(), "item-signatures")
    n_rows, last = signed.agg(F.count("*"), F.max("_i")).first()
    rounds = max(1, -(-n_rows // BROADCAST_ROWS))
    seeds = range(last + 1 if n_rows else 1)  # no more functions than the items' sizes ask for

    # Dealt by document, so that its blocks are signed where they are.
    placed = docs.repartition("doc_id")
    blocks = shingle_rows(placed, ["doc_id"], size).groupBy("doc_id", F.floor(F.col("at") / block).alias("_b")).agg(*least()).select("doc_id", values())
    found = None
    for k in range(rounds):
        # Each round's share is bounded by BROADCAST_ROWS.
        part = F.broadcast(signed.where(F.pmod(F.xxhash64("item_id", "_i"), F.lit(rounds)) == k))
        hits = blocks.join(part, ["_i", "_v"]).select("doc_id", "item_id").distinct()
        found = hits if found is None else found.union(hits)
    candidates = stage(found.distinct(), "candidate-documents")

    sizes = item_shingles.groupBy("item_id").agg(F.countDistinct("shingle").alias("_size"))
    texts = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    wanted = item_shingles.select("item_id", "shingle").distinct()
    held = shingle_rows(texts, ["doc_id"], size).select("doc_id", "shingle").join(wanted, "shingle").distinct()
    leaks = (
        held.join(candidates, ["doc_id", "item_id"]).groupBy("doc_id", "item_id").agg(F.count("*").alias("_held"))
        .join(sizes, "item_id").where(F.col("_held") >= containment * F.col("_size"))
        .select("doc_id", "item_id", (F.col("_held") / F.col("_size")).alias("containment"))
    )
    return leaks.union(_find_single(docs, singles, lengths)) if lengths else leaks


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
