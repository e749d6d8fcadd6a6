"""Removing repeated passages with a suffix array built in parts.

A byte goes when a string of ``length`` bytes that covers it also starts earlier:
in a document with a smaller doc_id, or earlier in the same one. Matches never
cross documents and are judged on the texts as given.

Strings are dealt by the smallest hash of the shorter strings inside them. Equal
strings have the same one and so meet in one bucket, whatever their number, and
neighbouring strings mostly share it, so they travel as stretches. A stretch that
equals an earlier one as a whole is decided at once. Of those left, every bucket
sorts all suffixes by the difference-cover algorithm, compares the first
``length`` bytes of neighbours, and finds the strings that start earlier elsewhere.

Texts are handled as UTF-8; a null one is empty. doc_id identifies a document:
rows that repeat one are taken for the same text. Rows without a doc_id come
before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.members import may_hold, member_filter
from pitwall.llm.packing import bucket_count, packed, unpacked
from pitwall.llm.suffixes import suffix_ranks
from pitwall.llm.tables import read, stage
from pitwall.llm.tokens import mix, running_hash, slices

LENGTH = 100
#: Most string starts in one stretch.
STRETCH = 64
#: Added to a stretch's number of starts if it may repeat a string within itself.
LOOPS = 128
#: Bytes of stretches whose suffixes are sorted together.
SORTED_BYTES = 4_000_000

STRETCHES = "bucket int, key binary, whole binary, doc binary, start binary, n binary"


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = pick(values[: len(values) - step], values[step:]), reach + step
    return values


def _stretches(column: pa.Array, docs: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """key, hash of the whole stretch, document, first start and number of starts of all stretches."""
    inner = (length + 1) // 2
    width = length - inner + 1
    for texts in slices(column):
        sizes = np.diff(texts.offsets)
        if sizes.max(initial=0) < length:
            continue
        hashed = running_hash(texts.data)
        at = np.arange(len(texts.data) - inner + 1)
        inner_hash = mix(hashed(at, at + inner))
        least = _sliding(np.minimum, inner_hash, width)
        # Inner strings that are the smallest of some string, and those of them that come again in it or right behind.
        held = _sliding(np.maximum, np.r_[np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)], width)
        smallest = np.flatnonzero(held == inner_hash)
        again = np.flatnonzero((inner_hash[smallest][1:] == inner_hash[smallest][:-1]) & (np.diff(smallest) <= width))
        doc = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
        heads = np.r_[0, np.cumsum(np.maximum(sizes - length + 1, 0))]
        start = np.arange(len(doc)) - heads[doc] + texts.offsets[doc]
        key = least[start]
        new = np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]
        run = np.flatnonzero(new)
        new |= (np.arange(len(doc)) - run[np.cumsum(new) - 1]) % STRETCH == 0
        first = np.flatnonzero(new)
        n = np.diff(np.r_[first, len(doc)])
        whole = mix(hashed(start[first], start[first] + n + length - 1) + n.astype(np.uint64))
        # A stretch with two of its smallest inner string may repeat a string within itself.
        before = np.searchsorted(smallest[again], start[first])
        loops = (before < len(again)) & (np.r_[smallest, len(at)][np.r_[again, len(smallest) - 1][before] + 1] < start[first] + n + width - 1)
        n = n + LOOPS * loops
        yield key[first], whole, docs[texts.first + doc[first]], start[first] - texts.offsets[doc[first]], n


def _sorted_out(table: pa.Table, length: int) -> pa.Table:
    """What one bucket's stretches decide: spans to remove, and stretches still to compare."""
    key, whole, doc = unpacked(table, "key", np.uint64), unpacked(table, "whole", np.uint64), unpacked(table, "doc", np.int64)
    start, n = unpacked(table, "start", np.int32), unpacked(table, "n", np.uint8).astype(np.int32)
    loops, n = n >= LOOPS, n % LOOPS
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    order = order[np.r_[False, same] | np.r_[same, False] | loops[order]] if len(order) else order
    order = order[np.lexsort((start[order], doc[order], whole[order], key[order]))]
    key, whole, doc, start, n, loops = (x[order] for x in (key, whole, doc, start, n, loops))
    first = np.r_[True, (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])][: len(key)]
    group = np.cumsum(np.r_[True, key[1:] != key[:-1]][: len(key)]) - 1
    several = np.bincount(group, first)[group] > 1 if len(key) else first
    kept = ~first | several | loops
    return pa.table({
        "key": pa.array(key.view(np.int64)[kept], mask=~first[kept]), "doc": doc[kept],
        "start": start[kept], "end": (start + n + np.where(first, 0, length - 1))[kept].astype(np.int32),
    })


def _earlier_elsewhere(data: np.ndarray, sizes: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(document, start) of the strings in the given stretches of text that start earlier in another place."""
    ends = np.cumsum(sizes + 1)
    text = np.ones(int(ends[-1]), np.int64)
    heads = ends - sizes - 1
    at = np.repeat(heads - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(data))
    text[at] = data.astype(np.int64) + 2
    starts = sizes - length + 1
    piece = np.repeat(np.arange(len(sizes)), starts)
    offset = np.arange(len(piece)) - (np.cumsum(starts) - starts)[piece]
    position = heads[piece] + offset
    order = np.argsort(suffix_ranks(text)[position])
    position, piece, offset = position[order], piece[order], offset[order]
    raw = text.astype(np.uint8)
    equal = np.ones(max(len(position) - 1, 0), bool)
    for k in range(length):
        left = np.flatnonzero(equal)
        equal[left] = raw[position[left + 1] + k] == raw[position[left] + k]
    group = np.cumsum(np.r_[True, ~equal]) - 1
    doc, start = doc[piece], start[piece] + offset
    order = np.lexsort((start, doc, group))
    later = np.r_[False, group[order][1:] == group[order][:-1]]
    # The same place can be in the text twice; it is not earlier than itself.
    head = np.maximum.accumulate(np.where(later, 0, np.arange(len(order))))
    later &= (doc[order] != doc[order][head]) | (start[order] != start[order][head])
    return doc[order][later], start[order][later]


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, start, end) of byte ranges to remove from the texts of ``docs`` (doc, text: no nulls); they may overlap."""
    buckets = bucket_count(docs.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_stretches(batch["text"], np.asarray(batch["doc"]), length))
            if found:
                key, whole, doc, start, n = map(np.concatenate, zip(*found))
                yield packed((mix(key) % np.uint64(buckets)).astype(np.int64), buckets, key=key, whole=whole, doc=doc, start=start.astype(np.int32), n=n.astype(np.uint8))

    sort_out = lambda table: _sorted_out(table, length)
    decided = stage(docs.mapInArrow(deal, STRETCHES).groupBy("bucket").applyInArrow(sort_out, "key long, doc long, start int, end int"), "stretches")
    open_ones = decided.where("key is not null")
    wanted = member_filter(open_ones.select("doc"))

    def concerned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted, np.asarray(batch["doc"]))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of each open stretch, dealt by key."""
        for batch in batches:
            key, doc, start, data, sizes = [], [], [], [], []
            for i, (text, parts) in enumerate(zip(batch["text"], batch["parts"])):
                text, parts = text.as_buffer(), parts.values
                keys, firsts, ends = (np.asarray(parts.field(k)) for k in range(3))
                key.append(keys)
                doc.append(np.full(len(keys), batch["doc"][i].as_py(), np.int64))
                start.append(firsts)
                sizes.append((ends - firsts + length - 1).astype(np.int32))
                data += [bytes(text[int(a) : int(b) + length - 1]) for a, b in zip(firsts, ends)]
            if key:
                key, doc, start, sizes = map(np.concatenate, (key, doc, start, sizes))
                bucket = (mix(key.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                rows = packed(bucket, buckets, key=key, doc=doc, start=start, sizes=sizes)
                counts = np.bincount(bucket, minlength=buckets)
                cuts = np.r_[0, np.cumsum(counts[counts > 0])]
                yield rows.append_column("data", pa.array([b"".join(data[i] for i in order[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        """Sort the suffixes of one bucket's stretches, key by key, in parts of bounded size."""
        key, doc, start = unpacked(table, "key", np.int64), unpacked(table, "doc", np.int64), unpacked(table, "start", np.int32)
        sizes, data = unpacked(table, "sizes", np.int32).astype(np.int64), unpacked(table, "data", np.uint8)
        heads = np.cumsum(sizes) - sizes
        order = np.argsort(key, kind="stable")
        key, total = key[order], np.cumsum(sizes[order])
        part = np.cumsum(np.r_[True, key[1:] != key[:-1]]) - 1
        part = (np.r_[0, total[np.flatnonzero(key[1:] != key[:-1])]] // SORTED_BYTES)[part]
        found = []
        for p in np.unique(part):
            own = order[part == p]
            text = data[np.repeat(heads[own] - (np.cumsum(sizes[own]) - sizes[own]), sizes[own]) + np.arange(sizes[own].sum())]
            found.append(_earlier_elsewhere(text, sizes[own], doc[own], start[own], length))
        doc, start = map(np.concatenate, zip(*found))
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)][: len(doc)])
        last = np.r_[head[1:], len(doc)][: len(head)] - 1
        return pa.table({"doc": doc[head], "start": start[head].astype(np.int32), "end": (start[last] + length).astype(np.int32)})

    parts = open_ones.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "end")).alias("parts"))
    texts = docs.mapInArrow(concerned, docs.schema).join(parts, "doc").select("doc", F.col("text").cast("binary").alias("text"), "parts")
    dealt = texts.mapInArrow(cut, "bucket int, key binary, doc binary, start binary, sizes binary, data binary")
    compared = dealt.groupBy("bucket").applyInArrow(compare, "doc long, start int, end int")
    return decided.where("key is null").select("doc", "start", "end").union(compared)


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes, merged spans and the bytes that stay."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            text, merged = text.as_buffer().to_pybytes(), []
            if spans.is_valid:
                start, end = (np.asarray(spans.values.field(k)) for k in (0, 1))
                order = np.argsort(start)
                start, reach = start[order], np.maximum.accumulate(end[order])
                head = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
                merged = list(zip(start[head].tolist(), reach[np.r_[head[1:], len(start)] - 1].tolist()))
            cuts = [0, *(x for span in merged for x in span), len(text)]
            rows.append((len(text), merged, b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([n for n, *_ in rows], pa.int64()), pa.array([[{"start": a, "end": b} for a, b in m] for _, m, _ in rows], span), pa.array([hashlib.sha256(k).hexdigest() for *_, k in rows], pa.string())],
            names=["doc_id", "n_bytes", "removed", "kept_sha256"],
        )


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept_sha256) for every row of ``docs`` (doc_id, text).

    removed lists the byte ranges that go, in order; kept_sha256 is of what stays.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    spans = stage(repeated_spans(keyed.select("doc", "text"), length), "repeated-spans")
    affected = member_filter(spans.select("doc"))

    def part(has: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(affected, np.asarray(batch["doc"])) == has))

        return keyed.mapInArrow(run, keyed.schema)

    kind = "array<struct<start:int,end:int>>"
    lists = spans.distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    touched = part(True).join(lists, "doc", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans")
    whole = part(False).select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(None).cast(kind).alias("spans"))
    return touched.union(whole).mapInArrow(_finished, f"doc_id long, n_bytes long, removed {kind}, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, at 100 bytes and more."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )
