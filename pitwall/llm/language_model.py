"""Fluency of documents under a stupid-backoff language model of the whole corpus.

A pair of words that also occurs elsewhere scores its count over the first word's
count, both without the pair's occurrences in the document itself, so that a text
cannot vouch for its own pairs. Any other word scores its share of all words,
times ``BACKOFF`` unless it opens the text.

All words and pairs count, however rare. Only the counts of words that make up at
least ``RARE`` of all words, never more than 1 / RARE, are sent to every task.
Pairs of such common words are dealt by the hash of the pair. Pairs with a rare
word are dealt by that word, so that its own count is found where its pairs meet;
a pair of two rare words goes to both, and each adds its part of the score. No rare
word is frequent enough to fill a task. What the pairs add is summed per document.

A null or empty text has no words, a score of 0 and a null mean. Repeated rows
are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.packing import bucket_count, packed, unpacked
from pitwall.llm.tables import read, stage
from pitwall.llm.tokens import Texts, mix, slices, words

BACKOFF = 0.4
#: Share of all words from which on a word is common.
RARE = 1e-6
#: What a rare word is in its pair; 1 more if the other word is rare too.
OPENS, SECOND, FIRST = 0, 2, 4


def common_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes and counts of the common words, and the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words(texts).hash for texts in slices(batch["text"])]
            hashes, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.record_batch({"word": hashes.view(np.int64), "n": n.astype(np.int64)})

    counts = stage(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= RARE * total).toArrow()
    hashes, n = np.asarray(common["word"]).view(np.uint64), np.asarray(common["n"]).astype(float)
    order = np.argsort(hashes)
    return hashes[order], n[order], total


def score_fluency(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every row of ``docs`` (doc_id, text), in natural logarithms.

    Rows are known by their place in ``docs``, which is read more than once: it has to be
    a stored table, not the result of a shuffle.
    """
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    known, counts, total = common_words(docs)
    fallback = np.log(counts / max(total, 1)) + np.log(BACKOFF)
    alone = np.r_[fallback, 0.0]  # rare words are scored where they are counted
    buckets = bucket_count(docs.sparkSession) // 2  # for each of both kinds of pairs
    homes = max(1, buckets // 2)  # sums are much smaller

    def numbered(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, number and hash of each word; rare words have the number len(known)."""
        found = words(texts)
        at = np.searchsorted(known, found.hash)
        return found.doc, np.where((at < len(known)) & (np.r_[known, np.uint64(0)][at] == found.hash), at, len(known)), found.hash

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the common words of each document score if none of its pairs occurs elsewhere."""
        for batch in batches:
            n, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for texts in slices(batch["text"]):
                doc, word, _ = numbered(texts)
                opens = np.r_[True, doc[1:] != doc[:-1]][: len(doc)] & (word < len(known))
                n.append(np.bincount(doc, minlength=texts.last - texts.first))
                score.append(np.bincount(doc, alone[word] - np.log(BACKOFF) * opens, texts.last - texts.first))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(np.concatenate(n)), pa.array(np.concatenate(score))], names=["row", "doc_id", "n_words", "unseen"])

    def counted(doc: np.ndarray, *parts: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct rows of the given columns, and how often each occurs."""
        order = np.lexsort((doc, *parts))
        columns = [x[order] for x in (doc, *parts)]
        new = np.zeros(max(len(doc) - 1, 0), bool)
        for x in columns:
            new |= x[1:] != x[:-1]
        heads = np.flatnonzero(np.r_[True, new][: len(doc)])
        return *(x[heads] for x in columns), np.diff(np.r_[heads, len(doc)])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's distinct pairs and their counts, packed by the hash of the pair or of its rare words."""
        for batch in batches:
            rows = np.asarray(batch["row"])
            for texts in slices(batch["text"]):
                doc, word, hashes = numbered(texts)
                follows = np.r_[False, doc[1:] == doc[:-1]][: len(doc)]
                is_rare = word == len(known)
                at = np.flatnonzero(follows & ~is_rare & ~np.r_[False, is_rare[:-1]][: len(doc)])
                found, pair, n = counted(doc[at], word[at - 1] * len(known) + word[at])
                bucket = (mix(pair.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                dealt = packed(bucket, buckets, pair=pair.astype(np.int64), row=rows[texts.first + found], n=n.astype(np.int32))
                none = pa.array([b""] * len(dealt), pa.binary())
                yield dealt.append_column("word", none).append_column("kind", none)
                # The other word of a pair by its number, or by its hash if it is rare too.
                other = np.where(is_rare, hashes.view(np.int64), word)
                second = np.flatnonzero(is_rare)
                first = np.flatnonzero(follows & np.r_[False, is_rare[:-1]][: len(doc)])
                kinds = np.r_[np.where(follows[second], SECOND + is_rare[second - 1], OPENS), FIRST + is_rare[first]].astype(np.uint8)
                others = np.r_[np.where(follows[second], other[second - 1], 0), other[first]]
                found, kind, other, word, n = counted(np.r_[doc[second], doc[first]], kinds, others, np.r_[hashes[second], hashes[first - 1]])
                bucket = buckets + (mix(word) % np.uint64(buckets)).astype(np.int64)
                yield packed(bucket, 2 * buckets, pair=other.astype(np.int64), row=rows[texts.first + found], n=n.astype(np.int32), word=word, kind=kind)

    def gains(table: pa.Table) -> pa.Table:
        """What the documents gain from the pairs of common words in one bucket."""
        pair, row, n = unpacked(table, "pair", np.int64), unpacked(table, "row", np.int64), unpacked(table, "n", np.int32)
        _, at = np.unique(pair, return_inverse=True)
        elsewhere = np.bincount(at, n)[at] - n
        seen = elsewhere > 0
        pair, row, n, elsewhere = pair[seen], row[seen], n[seen], elsewhere[seen]
        first, second = pair // max(len(known), 1), pair % max(len(known), 1)
        gain = n * (np.log(elsewhere / np.maximum(counts[first] - n, elsewhere)) - fallback[second])
        return summed(row, gain)

    def rare_scores(table: pa.Table) -> pa.Table:
        """What the rare words of one bucket add to the documents, alone and in pairs."""
        word, other, kind = unpacked(table, "word", np.uint64), unpacked(table, "pair", np.int64), unpacked(table, "kind", np.uint8)
        row, n = unpacked(table, "row", np.int64), unpacked(table, "n", np.int32)
        _, at = np.unique(word, return_inverse=True)
        # Every occurrence of a word opens a text or is second in one pair.
        count = np.bincount(at, n * (kind < FIRST))[at]
        _, at = np.unique(mix(word + mix(mix(other.view(np.uint64)) + kind)), return_inverse=True)
        elsewhere = np.where(kind == OPENS, 0, np.bincount(at, n)[at] - n)
        seen = elsewhere > 0
        score = np.where(kind < FIRST, np.log(np.maximum(count, 1) / max(total, 1)) + np.log(BACKOFF) * (kind != OPENS), 0.0)
        score[seen] = 0.0
        # The pair's count is added where its second word is scored, the first word's count where that is known.
        adds = seen & (kind != FIRST + 1)
        score[adds] += np.log(elsewhere[adds])
        after_common, before_common, first = seen & (kind == SECOND), seen & (kind == FIRST), seen & (kind >= FIRST)
        score[after_common] -= np.log(counts[other[after_common]] - n[after_common])
        score[before_common] -= fallback[other[before_common]]
        score[first] -= np.log(count[first] - n[first])
        return summed(row, n * score)

    def summed(row: np.ndarray, gain: np.ndarray) -> pa.Table:
        """Each document's sum, packed by the hash of its row."""
        rows, at = np.unique(row, return_inverse=True)
        home = (mix(rows.view(np.uint64)) % np.uint64(homes)).astype(np.int64)
        return pa.Table.from_batches([packed(home, homes, row=rows, gain=np.bincount(at, gain, len(rows)).astype(float))])

    def total_gains(table: pa.Table) -> pa.Table:
        rows, at = np.unique(unpacked(table, "row", np.int64), return_inverse=True)
        return pa.table({"row": rows, "gain": np.bincount(at, unpacked(table, "gain", float), len(rows)).astype(float)})

    def scores(table: pa.Table) -> pa.Table:
        return (gains if table["bucket"][0].as_py() < buckets else rare_scores)(table)

    base = stage(docs.mapInArrow(unseen, "row long, doc_id long, n_words long, unseen double"), "unseen-scores")
    dealt = docs.select("row", "text").mapInArrow(pairs, "bucket int, pair binary, row binary, n binary, word binary, kind binary")
    sums = dealt.groupBy("bucket").applyInArrow(scores, "bucket int, row binary, gain binary")
    gained = sums.groupBy("bucket").applyInArrow(total_gains, "row long, gain double")
    score = F.col("unseen") + F.coalesce("gain", F.lit(0.0))
    return base.join(gained, "row", "left").select(
        "doc_id", "n_words", score.alias("log_score"), F.when(F.col("n_words") > 0, score / F.col("n_words")).alias("mean_log_score")
    )


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document."""
    return score_fluency(read(spark, folder, "documents"))
