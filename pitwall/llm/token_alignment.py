"""How the tokens of one tokenizer correspond to those of another, learned from a corpus.

Each text is encoded by both. Where a token of A and one of B end at the same byte, the
two are linked, and the tokens since the last such place form a group. How often each
pair of ids is linked in the whole corpus tells which id of A means which id of B.

Most groups are one token of A and the token of B with the same bytes. A table from ids of
A to ids of B recognises them, and they are counted in vectors as long as the vocabulary.
Only the other links are counted as pairs in a shuffle.

A null or empty text has no tokens; neither has one that a tokenizer doesn't give back byte
for byte. Repeated rows count each time. Columns besides doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage
from pitwall.llm.vocabularies import Vocabulary, VocabularyFile, vocabulary, vocabulary_file

#: Characters encoded at once.
SLICE_CHARS = 300_000
#: Rows whose links are looked at together.
LINK_ROWS = 256
#: Pairs with at least this share of all links are sent to every task: at most a million.
COMMON = 1e-6

_ALIGNED = (
    "row long, doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, pairs array<long>"
)
_SCORED = "row long, n_best long, count_sum long, rare array<long>"


def same_bytes(a: Vocabulary, b: Vocabulary) -> np.ndarray:
    """For each id of A the id of B with the same bytes, or -1."""
    ids = {token: i for i, token in reversed(list(enumerate(b.tokens))) if token}
    return np.array([ids.get(token, -1) for token in a.tokens], np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``SLICE_CHARS`` characters, each with the number of its first row."""
    texts, size, first = [], 0, 0
    for i, text in enumerate(batch["text"]):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= SLICE_CHARS:
            yield first, texts
            texts, size, first = [], 0, i + 1
    if texts:
        yield first, texts


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), LINK_ROWS):
            yield batch.slice(first, LINK_ROWS)


def _encoded(texts: list[str], a: Vocabulary, b: Vocabulary) -> tuple[list[list[int]], list[list[int]]]:
    """Ids of each text under both; none if either doesn't give back its bytes."""
    of_a, of_b = a.encode(texts), b.encode(texts)
    for i, text in enumerate(texts):
        whole = f" {text}".encode()
        if not text or any(b"".join(map(v.tokens.__getitem__, ids)) != whole for v, ids in ((a, of_a[i]), (b, of_b[i]))):
            of_a[i], of_b[i] = [], []
    return of_a, of_b


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, ids)])
    return np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1]), bounds


@cache
def _digits(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimals of all numbers of so many bits, with room for one more character, and how many each has."""
    width = len(str((1 << bits) - 1)) + 1
    digits = np.array([str(i) for i in range(1 << bits)], f"S{width}").view(np.uint8).reshape(-1, width)
    return digits, (digits != 0).sum(axis=1)


def _written(ids: np.ndarray, after: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The decimal ids, each followed by its separator, as bytes, and where each begins and the last ends."""
    digits, sizes = _digits(max(1, int(ids.max(initial=0))).bit_length())
    text, size = digits[ids], sizes[ids]
    text[np.arange(len(ids)), size] = after
    inside = np.arange(digits.shape[1]) <= size[:, None]
    return memoryview(text[inside]), np.r_[0, np.cumsum(size + 1)]


def _listed(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _aligned(texts: list[str], a: Vocabulary, b: Vocabulary, same: np.ndarray) -> dict[str, pa.Array]:
    """Counts, the hash of the groups and all links of each text."""
    (of_a, a_bounds), (of_b, b_bounds) = map(_flat, _encoded(texts, a, b))
    # Both sides have as many bytes in every text, so ends agree over the whole slice.
    a_end, b_end = np.cumsum(a.sizes[of_a]), np.cumsum(b.sizes[of_b])
    a_cut = np.flatnonzero(np.isin(a_end, b_end, assume_unique=True))
    b_cut = np.searchsorted(b_end, a_end[a_cut])
    bounds = np.searchsorted(a_cut, a_bounds)
    # Each token in its place among the groups, followed by its separator.
    a_after, b_after = np.full(len(of_a), ord(",")), np.full(len(of_b), ord(","))
    a_after[a_cut], b_after[b_cut] = ord("|"), ord(";")
    a_place = np.arange(len(of_a)) + np.repeat(np.r_[0, b_cut + 1][: len(a_cut)], np.diff(a_cut, prepend=-1))
    b_place = np.arange(len(of_b)) + np.repeat(a_cut + 1, np.diff(b_cut, prepend=-1))
    ids, after = np.empty((2, len(of_a) + len(of_b)), np.int64)
    ids[a_place], ids[b_place], after[a_place], after[b_place] = of_a, of_b, a_after, b_after
    written, starts = _written(ids, after)
    ends = starts[a_bounds + b_bounds].tolist()
    hashes = [hashlib.sha256(written[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:])]
    a_id, b_id = of_a[a_cut], of_b[b_cut]
    plain = same[a_id] == b_id
    before = np.r_[0, np.cumsum(plain)]
    count = lambda x: pa.array(np.diff(x), pa.int64())
    return {
        "n_a": count(a_bounds), "n_b": count(b_bounds), "n_groups": count(bounds), "n_links": count(bounds),
        "groups_sha256": pa.array(hashes, pa.string()),
        "same": _listed(a_id[plain], before[bounds], pa.int32()),
        "pairs": _listed(a_id[~plain] * len(b.tokens) + b_id[~plain], (bounds - before[bounds]), pa.int64()),
    }


def align(docs: DataFrame, a_file: VocabularyFile, b_file: VocabularyFile) -> DataFrame:
    """Each text's counts, the hash of its groups, and its links: ``same`` by id of A, ``pairs`` by A * size of B + B."""
    files = docs.sparkSession.sparkContext.broadcast((a_file, b_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = map(vocabulary, files.value)
        same = same_bytes(a, b)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in _slices(batch):
                rows = {"row": pa.array(range(row, row + len(texts)), pa.int64()), "doc_id": batch["doc_id"].slice(first, len(texts))}
                yield pa.record_batch(rows | _aligned(texts, a, b, same))
                row += len(texts)

    schema = _ALIGNED.format(id=docs.schema["doc_id"].dataType.simpleString())
    return stage(docs.select("doc_id", "text").mapInArrow(run, schema), "aligned")


def link_counts(aligned: DataFrame, same: np.ndarray, b_size: int) -> DataFrame:
    """(pair, a_id, b_id, links, best) for every pair of ids that is linked; best: no other id of A has more links to b_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same), np.int64)
        for batch in _few_rows(batches):
            vector += np.bincount(np.asarray(batch["same"].flatten()), minlength=len(same))
            pairs, links = np.unique(np.asarray(batch["pairs"].flatten()), return_counts=True)
            yield pa.record_batch({"pair": pa.array(pairs, pa.int64()), "links": pa.array(links, pa.int64())})
        seen = np.flatnonzero(vector)
        yield pa.record_batch({"pair": pa.array(seen * b_size + same[seen], pa.int64()), "links": pa.array(vector[seen], pa.int64())})

    counts = stage(aligned.select("same", "pairs").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")), "links")
    counts = counts.select("pair", F.expr(f"int(pair div {b_size})").alias("a_id"), (F.col("pair") % b_size).cast("int").alias("b_id"), "links")
    # One row for each id of B.
    most = F.broadcast(counts.groupBy("b_id").agg(F.max("links").alias("_most")))
    return stage(counts.join(most, "b_id").select("pair", "a_id", "b_id", "links", (F.col("links") == F.col("_most")).alias("best")), "link-counts")


def score_links(aligned: DataFrame, counts: DataFrame, same: np.ndarray, b_size: int) -> DataFrame:
    """(row, n_best, count_sum): each text's links that are the best of their id of B, and the sum of their counts."""
    spark = aligned.sparkSession
    least = (counts.agg(F.sum("links")).first()[0] or 0) * COMMON
    common = counts.where(F.col("links") >= least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([np.asarray(common[c]) for c in ("pair", "links", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = known.value
        for batch in _few_rows(batches):
            row, sums, bests, rare = np.asarray(batch["row"]), np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            plain = np.asarray(batch["same"].flatten()).astype(np.int64)
            for column, found in (("same", plain * b_size + same[plain]), ("pairs", np.asarray(batch["pairs"].flatten()))):
                owner = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(batch[column])))
                at = np.searchsorted(pair, found)
                hit = at < len(pair)
                hit[hit] = pair[at[hit]] == found[hit]
                # bincount adds floats, which are exact only up to 2**53: add the counts as integers.
                np.add.at(sums, owner[hit], links[at[hit]])
                bests += np.bincount(owner[hit], best[at[hit]], minlength=len(batch)).astype(np.int64)
                rare.append((owner[~hit], found[~hit]))
            owner, found = map(np.concatenate, zip(*rare))
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(batch) + 1))
            yield pa.record_batch({
                "row": pa.array(row), "n_best": pa.array(bests), "count_sum": pa.array(sums), "rare": _listed(found[order], bounds, pa.int64())
            })

    scored = stage(aligned.select("row", "same", "pairs").mapInArrow(run, _SCORED), "scored-links")
    rare = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("n"))
    rare = rare.join(counts.where(F.col("links") < least).select("pair", "links", "best"), "pair").select(
        "row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("links")).alias("count_sum")
    )
    both = scored.select("row", "n_best", "count_sum").unionByName(rare)
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> tuple[DataFrame, DataFrame]:
    """Alignment of every text, and how often each pair of ids is linked (see ``link_counts``)."""
    a_file, b_file = vocabulary_file(a_path), vocabulary_file(b_path)
    a, b = vocabulary(a_file), vocabulary(b_file)
    same, b_size = same_bytes(a, b), len(b.tokens)
    aligned = align(docs, a_file, b_file)
    counts = link_counts(aligned, same, b_size)
    texts = aligned.drop("same", "pairs").join(score_links(aligned, counts, same, b_size), "row").drop("row")
    return texts, counts


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all documents; TOKENIZER_DIR names the folder of the vocabulary files."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return align_tokenizers(read(spark, folder, "documents"), *files)[0].select(*columns)
