"""Exact similarity join of documents on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
``percent`` / 100. If so, their sets differ in at most a ninth (for 80 %) of the
summed sizes. Shingles are hashed into segments, as many as the size band asks
for. A difference spoils at most one segment, so two linked documents agree on a
whole segment among any (differences + 1) that both rank first. Each document
therefore indexes only that many of its segments, the rarest first: ranks come
from hashed counts over all documents, so segments of widely shared passages are
passed over. Sets of a few shingles index their one-deletion neighbourhoods
instead. A set's outline is a bitmap in which each shingle flips one bit. Two sets differ
in at least as many shingles as their outlines do in bits, so most pairs that are not
similar enough are dropped by outlines; every other one is verified on the whole sets.

Equal sets are one node throughout, identified by a 64-bit hash, so copies never
meet as pairs. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.members import may_hold, member_filter
from pitwall.llm.packing import bucket_count, packed, unpacked
from pitwall.llm.tables import read, stage
from pitwall.llm.tokens import SHINGLE_WORDS, mix, shingles, slices, words

PERCENT = 80
#: Largest set of the first band, whose documents index one-deletion neighbourhoods.
TINY = 7
#: Each further band reaches to so many times the size of the one before.
BAND_GROWTH = 4
#: Hashed counters that rank segments by how common they are; 1 MB, whatever the input's size.
COUNTERS = 1 << 18
BLOCKS = 64
#: Members of a key that all others are compared with first.
HUBS = 12
#: Tasks that share the keys around one component.
SPREAD = 4
#: Bytes of a set's outline. Those of large sets are longer, by a power of two, and can be folded to this.
OUTLINE = 128


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text without words has none."""
    for texts in slices(column):
        doc, values = shingles(words(texts), size)
        cuts = np.searchsorted(doc, np.arange(texts.last - texts.first + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(values[a:b])


def _set_id(values: np.ndarray) -> int:
    total = mix(values ^ np.uint64(0x2545F4914F6CDD1D)).sum(dtype=np.uint64) + np.uint64(len(values))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _outline(values: np.ndarray) -> bytes:
    bits = OUTLINE * 8
    while 2 * bits < 3 * len(values):
        bits *= 2
    flips = np.bincount((values >> np.uint64(8)).astype(np.int64) % bits, minlength=bits)
    return np.packbits(flips & 1 == 1, bitorder="little").tobytes()


def _folded(outline: bytes, size: int = OUTLINE) -> np.ndarray:
    """The outline as it would be with ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(outline, np.uint8).reshape(-1, size), axis=0)


def _folded_all(outlines: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of ``OUTLINE`` bytes for each outline."""
    return np.frombuffer(b"".join(x if len(x) == OUTLINE else _folded(x).tobytes() for x in outlines.to_pylist()), np.uint8).reshape(-1, OUTLINE)


def _bands(percent: int, largest: int) -> Iterator[tuple[int, int]]:
    """(smallest, largest) size of each band up to a set of ``largest`` shingles."""
    low, high = 1, TINY
    while low <= largest:
        yield low, high
        low, high = high + 1, (high + 1) * BAND_GROWTH - 1


def segment_keys(values: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The keys under which a set is indexed, in its own size band and in those of smaller partners."""
    n, keys = len(values), []
    for low, high in _bands(percent, n):
        if high * 100 < n * percent:  # every set of that band is too small for this one
            continue
        partner = min(high, n) if high < n else n * 100 // percent
        differ = (100 - percent) * (n + partner) // (100 + percent)
        salt = np.uint64(high * 0x9E3779B97F4A7C15 % (1 << 64))
        if high == TINY and differ < 2:
            scrambled = mix(values)
            whole = scrambled.sum(dtype=np.uint64)
            keys.append(mix(np.r_[whole, whole - scrambled] ^ salt))
            continue
        segments = np.uint64(max(256, high))
        at = ((values >> np.uint64(32)) * segments) >> np.uint64(32)
        heads = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        key = mix(np.add.reduceat(mix(values + at), heads) ^ salt)
        often = np.minimum.reduceat(common[(values >> np.uint64(20)) % np.uint64(len(common))], heads)
        rank = (often.astype(np.uint64) << np.uint64(58)) | (key >> np.uint64(6))
        keys.append(key[np.argsort(rank)[: differ + 1]])
    return np.concatenate(keys) if keys else values[:0]


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """For each hashed counter, the binary logarithm of how many shingles of all documents fall on it."""
    width = COUNTERS // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                _, values = shingles(words(texts), size)
                total += np.bincount(((values >> np.uint64(20)) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.record_batch({"block": np.arange(BLOCKS, dtype=np.int32), "counts": pa.array([total[i * width : (i + 1) * width].astype(np.uint32).tobytes() for i in range(BLOCKS)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.record_batch({"block": pa.array(list(total), pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    rows = docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, "block int, counts binary").collect()
    common = np.zeros((BLOCKS, width), np.int64)
    for row in rows:
        common[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return np.log2(common.ravel() + 1).astype(np.uint8)


def _shared_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, node, hubs) for every index key that two or more different sets have; hubs are some of its nodes."""
    common = _common_shingles(docs, size)
    buckets = bucket_count(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes = [], []
            for values in shingle_sets(batch["text"], size):
                if len(values) and (node := _set_id(values)) not in seen:
                    seen.add(node)
                    keys.append(segment_keys(values, percent, common))
                    nodes.append(np.full(len(keys[-1]), node, np.int64))
            if keys:
                key, dealt = np.concatenate(keys), np.uint64(buckets)
                # Within a bucket 32 bits tell keys apart; the few that agree by chance only bring up a pair in vain.
                yield packed((key % dealt).astype(np.int64), buckets, keys=(key // dealt).astype(np.uint32), nodes=np.concatenate(nodes))

    def meet(table: pa.Table) -> pa.Table:
        keys, nodes = unpacked(table, "keys", np.uint32), unpacked(table, "nodes", np.int64)
        order = np.argsort(keys)
        keys, nodes = keys[order], nodes[order]
        same = keys[1:] == keys[:-1]
        kept = np.r_[False, same] | np.r_[same, False]
        keys, nodes = keys[kept], nodes[kept]
        # Hubs are the first by a scrambled id, so that the many keys of one group share them.
        order = np.lexsort((mix(nodes.view(np.uint64)), keys))
        keys, nodes = keys[order], nodes[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])] if len(keys) else np.zeros(0, bool)
        keys, nodes = keys[new], nodes[new]
        first, last = np.searchsorted(keys, keys), np.searchsorted(keys, keys, "right") - 1
        several = last > first
        keys, nodes, first, last, all_nodes = keys[several], nodes[several], first[several], last[several], nodes
        hubs = all_nodes[np.minimum(first[:, None] + np.arange(HUBS), last[:, None])]
        return pa.table({
            "key": (table["bucket"][0].as_py() << 32) + keys.astype(np.int64),
            "node": nodes,
            "hubs": pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * HUBS, hubs.ravel()),
        })

    indexed = docs.select("text").mapInArrow(index, "bucket int, keys binary, nodes binary")
    return stage(indexed.groupBy("bucket").applyInArrow(meet, "key long, node long, hubs array<long>"), "shared-keys")


def _close(n: np.ndarray, x: np.ndarray, m: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of sizes n and m with outlines x and y can be similar enough."""
    return np.bitwise_count(x ^ y).sum(axis=-1, dtype=np.int64) <= (100 - percent) * (n + m) // (100 + percent)


def _plausible(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their outlines don't rule out."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = np.asarray(batch["n"]), np.asarray(batch["m"])
            keep = _close(n, _folded_all(batch["x"]), m, _folded_all(batch["y"]), percent)
            for i in np.flatnonzero(keep):
                x, y = batch["x"][i].as_py(), batch["y"][i].as_py()
                size = min(len(x), len(y))
                keep[i] = size == OUTLINE or _close(n[i], _folded(x, size), m[i], _folded(y, size), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda node, n, outline: outlines.select(F.col("node").alias(node), F.col("n_shingles").alias(n), F.col("outline").alias(outline))
    return stage(pairs.join(side("a", "n", "x"), "a").join(side("b", "m", "y"), "b").mapInArrow(close, "a long, b long"), "plausible-pairs")


def _across(shared: DataFrame, roots: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Plausible pairs of one key that are still in different components and haven't been tried.

    Keys with the same members are gone through once. Members are compared by
    outline where they meet, and only plausible pairs leave the task. Keys around
    one component go to a few tasks, as they mostly bring up the same pairs.
    """
    others = shared.where(~F.array_contains("hubs", F.col("node")))
    placed = others.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"))
    once = keys.where("low <> high").groupBy("members", "n").agg(F.min("key").alias("key")).select("key")
    home = roots.select(F.col("node").alias("hub"), F.col("root").alias("home"))
    members = (
        placed.withColumn("hub", F.col("hubs")[0]).join(once, "key").join(outlines, "node").join(home, "hub", "left")
        .select("key", "node", "root", "n_shingles", "outline", F.xxhash64(F.coalesce("home", "hub"), F.pmod("key", F.lit(SPREAD))).alias("home"))
    )

    def pairs(rows: pa.Table) -> np.ndarray:
        key, node, root, n = (np.asarray(rows[c]) for c in ("key", "node", "root", "n_shingles"))
        outline = _folded_all(rows["outline"])
        last = np.r_[np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)]
        last = last[np.searchsorted(last, np.arange(len(key)), "right")]
        found = [np.zeros((0, 2), np.int64)]
        for i in range(len(key)):
            # Sorted by size: larger sets follow until they are too large.
            end = i + 1 + np.searchsorted(n[i + 1 : last[i]], n[i] * 100 // percent, "right")
            other = np.arange(i + 1, end)
            other = other[root[other] != root[i]]
            other = other[_close(n[i], outline[i], n[other], outline[other], percent)] if len(other) else other
            found.append(np.stack([np.full(len(other), node[i]), node[other]], axis=1))
        return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = None, np.zeros((0, 2), np.int64)
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            key = np.asarray(rows["key"])
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            held = rows.slice(cut)  # the last key may go on in the next batch
            if cut:
                found = np.unique(np.concatenate([found, pairs(rows.slice(0, cut))]), axis=0)
        if held is not None and len(held):
            found = np.unique(np.concatenate([found, pairs(held)]), axis=0)
        yield pa.record_batch({"a": found[:, 0].copy(), "b": found[:, 1].copy()})

    return stage(members.repartition("home").sortWithinPartitions("key", "n_shingles").mapInArrow(near, "a long, b long").distinct(), "open-pairs")


def _verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    # Sets of other documents stay out of the shuffle.
    wanted = member_filter(pairs.select(F.explode(F.array("a", "b")).alias("node")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for values in shingle_sets(batch["text"], size):
                node = _set_id(values)
                if len(values) and node not in seen and may_hold(wanted, np.array([node]))[0]:
                    seen.add(node)
                    found.append((node, values.tobytes()))
            yield pa.record_batch({"node": pa.array([x for x, _ in found], pa.int64()), "shingles": pa.array([x for _, x in found], pa.binary())})

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                union = len(both) - int((both[1:] == both[:-1]).sum())
                keep.append(100 * (len(x) + len(y) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = docs.select("text").mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"])
    joined = pairs.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
        found.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return stage(joined.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"), "similar-pairs")


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable by links, itself included.
    Documents without words link with nothing. Repeated rows each get a row;
    rows with a null doc_id link as others do but never name a component.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(v), _set_id(v) if len(v) else None, _outline(v)) for v in shingle_sets(batch["text"], size)]
            n, node, outline = zip(*found) if found else ((), (), ())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "node": pa.array(node, pa.int64()), "outline": pa.array(outline, pa.binary())})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stage(docs.mapInArrow(members, "doc_id long, n_shingles long, node long, outline binary"), "shingle-sets")
    outlines = rows.where("node is not null").select("node", "n_shingles", "outline").dropDuplicates(["node"])
    shared = _shared_keys(docs, size, percent)
    stars = shared.select("node", F.explode("hubs").alias("hub")).where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    first = _verified(docs, _plausible(stars, outlines, percent), size, percent)
    roots = stage(components(first), "components")
    # What is left: keys that still join different components.
    across = _across(shared, roots, outlines, percent)
    if not across.isEmpty():
        second = _verified(docs, _plausible(across, outlines, percent), size, percent)
        roots = stage(components(first.union(second)), "components")
    least = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left")
    least = least.select("node", "least", F.coalesce("root", "node").alias("root"))
    named = least.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    return rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, at five-word shingles and a similarity of 0.8."""
    return similar_documents(read(spark, folder, "documents"))
