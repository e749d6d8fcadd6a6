"""Toxic passages by maximum-scoring segments over token log-odds.

Each token whose share of toxic documents differs from the average, by a
likelihood-ratio test, weighs its log-odds of toxic against clean documents,
shrunk by a small prior. Every other token costs a little. A linear scan finds all maximal segments of a text; the chance that a
clean text of the same length reaches its best segment follows an extreme-value
law, and that chance is turned into a score from 0 to 1. The size of the prior and the
last step are chosen by cross-validation: every labelled document is scored with weights
learned from the others' folds.

Rows: one per input row, repeated rows included. A null or empty text has no
passage and gets the score of a text without any toxic token. Without labels of
both kinds every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage
from pitwall.llm.tokens import LETTERS, slices, words

#: Most labelled documents the model is fitted on, picked by a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: Documents of average toxicity that every token is taken to be in besides its own; cross-validation picks one.
PRIORS = (0.3, 1.0, 3.0, 10.0)
FOLDS = 4
#: Standard errors by which a token's toxic share must differ from the average to carry its own weight.
MIN_Z = 4.0
#: Cost of every token without a weight of its own.
GAP_COST = 0.05

PASSAGES = "array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    """Token weights (sorted hashes), extreme-value constants and the calibration line."""

    tokens: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    intercept: float = -50.0

    def surprise(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Minus the log of how many segments this good a clean text of that length has by chance."""
        return self.decay * best - np.log(self.rate * np.maximum(n_words, 1))

    def evidence(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """The surprise; a text without a toxic segment never has any in favour of toxicity."""
        surprise = self.surprise(best, n_words)
        return np.where(best > 0, surprise, np.minimum(0, surprise))

    def score(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        line = self.slope * self.evidence(best, n_words) + self.intercept
        return 1 / (1 + np.exp(-np.clip(line, -50, 50)))


def maximal_segments(at: np.ndarray, weights: np.ndarray, gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first token, last token, score) of one text.

    ``at`` and ``weights`` list the tokens with a weight of their own; the tokens
    between them cost ``gap_cost`` each. Every maximal segment starts and ends at
    a positive token, so only those are visited. Amortised linear time.
    """
    running = np.cumsum(weights + gap_cost) - gap_cost * (at + 1)
    found: list[list[float]] = []  # first, last, running score before and after
    for k in np.flatnonzero(weights > 0):
        first, low, high = int(at[k]), running[k] - weights[k], running[k]
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        else:
            j = -1
        found.append([first, int(at[k]), low, high, j])
    return [(int(a), int(b), float(high - low)) for a, b, low, high, _ in found]


def _scan(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """(number of words, maximal segments as byte ranges) of each text."""
    for texts in slices(column):
        found = words(texts, LETTERS)
        counts = np.bincount(found.doc, minlength=texts.last - texts.first)
        heads = np.r_[0, np.cumsum(counts)]
        k = np.minimum(np.searchsorted(model.tokens, found.hash), max(len(model.tokens) - 1, 0))
        own = np.flatnonzero(model.tokens[k] == found.hash) if len(model.tokens) else np.zeros(0, int)
        cuts = np.searchsorted(own, heads)
        weights = model.weights[k[own]] if len(own) else np.zeros(0)
        for i, n in enumerate(counts):
            a, b = cuts[i], cuts[i + 1]
            parts = []
            if b > a and weights[a:b].max() > 0:
                base = texts.offsets[i]
                for x, y, s in maximal_segments(own[a:b] - heads[i], weights[a:b], GAP_COST):
                    parts.append((int(found.start[heads[i] + x] - base), int(found.end[heads[i] + y] - base), s))
            yield int(n), parts


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each fold and kind that hold a token, summed over the slice."""
    for batch in batches:
        group = np.asarray(batch["_fold"]) * 2 + np.asarray(batch["_toxic"])
        for texts in slices(batch["_text"]):
            found = words(texts, LETTERS)
            pairs = np.unique(np.stack([found.hash, found.doc.astype(np.uint64)]), axis=1) if len(found.doc) else np.zeros((2, 0), np.uint64)
            hashes, at = np.unique(pairs[0], return_inverse=True)
            groups = group[texts.first + pairs[1].astype(int)]
            yield pa.record_batch({"token": hashes.view(np.int64)} | {f"n{g}": np.bincount(at, groups == g, len(hashes)).astype(np.int64) for g in range(2 * FOLDS)})


def _deviation(toxic: Column, clean: Column, share: float) -> Column:
    """Signed root of the likelihood ratio of a token's own toxic share against the average ``share``.

    It is read like a z-score, also where one of the counts is 0.
    """
    n = toxic + clean
    part = lambda count, expected: F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
    ratio = 2 * (part(toxic, n * share) + part(clean, n * (1 - share)))
    return F.signum(toxic - n * share) * F.sqrt(F.greatest(ratio, F.lit(0.0)))


def log_odds(toxic: np.ndarray, clean: np.ndarray, totals: tuple[float, float], prior: float) -> np.ndarray:
    """Log-odds of toxic against clean for each token, shrunk by ``prior`` documents of average toxicity."""
    share = totals[0] / sum(totals)
    return np.log((toxic + prior * share) / totals[0]) - np.log((clean + prior * (1 - share)) / totals[1])


def _decay(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(root * weight)) = 1, the tail rate of best segments of clean text."""
    rest = 1 - share.sum()
    total = lambda x: (share * np.exp(np.minimum(x * weights, 700))).sum() + rest * np.exp(-x * GAP_COST)
    low, high = 1e-6, 1.0
    if not (weights > 0).any() or total(low) >= 1:
        return 1.0
    while total(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if total(middle) < 1 else (low, middle)
    return high


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly smoothed logistic regression of y on x."""
    design, beta = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))) @ design.T + 1e-2 * np.eye(2), design @ (y - p) - 1e-2 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(max(beta[0], 0)), float(beta[1])


def _loss(x: np.ndarray, y: np.ndarray) -> float:
    """Log loss of the calibrated scores of ``x``, both kinds weighing the same."""
    slope, intercept = _calibrated(x, y)
    signed = np.where(y == 1, 1, -1) * (slope * x + intercept)
    cost = np.logaddexp(0, -signed)
    return float(cost[y == 1].mean() + cost[y == 0].mean())


def _with_law(model: ToxicityModel, clean: np.ndarray, best: np.ndarray, n: np.ndarray) -> ToxicityModel:
    """``model`` with the extreme-value law of clean texts: their tokens' counts, best segments and lengths."""
    model.decay = _decay(model.weights, clean / max(n.sum(), 1))
    model.rate = float(max(len(n), 1) / max((n * np.exp(-model.decay * best)).sum(), 1e-300))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (1 or 0). Rows
    without an id or a label are left out; of repeated labels the larger counts.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.col("toxic").cast("int")).alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )
    # max_rows bounds the broadcast side.
    training = stage(
        docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).join(F.broadcast(chosen), "_id")
        .select("_text", "_toxic", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(FOLDS)).cast("int").alias("_fold")),
        "toxicity-training",
    )
    kinds = {r["_toxic"]: r["count"] for r in training.groupBy("_toxic").count().collect()}
    if len(kinds) < 2:
        return ToxicityModel(intercept=50.0 if 1 in kinds else -50.0)
    groups = [f"n{g}" for g in range(2 * FOLDS)]
    counts = stage(
        training.mapInArrow(_token_counts, ", ".join(["token long", *(f"{g} long" for g in groups)])).groupBy("token").agg(*(F.sum(g).alias(g) for g in groups)),
        "toxicity-tokens",
    )
    sums = np.array(counts.agg(*(F.coalesce(F.sum(g), F.lit(0)) for g in groups)).first(), float).reshape(FOLDS, 2)
    # For each fold the counts of all others, and last those of all folds.
    without = [[g for g in range(FOLDS) if g != fold] for fold in range(FOLDS)] + [list(range(FOLDS))]
    totals = [(max(sums[kept, 1].sum(), 1), max(sums[kept, 0].sum(), 1)) for kept in without]
    column = lambda kept, kind: sum((F.col(f"n{2 * g + kind}") for g in kept[1:]), F.col(f"n{2 * kept[0] + kind}"))
    marked = [F.abs(_deviation(column(kept, 1), column(kept, 0), t / (t + c))) >= MIN_Z for kept, (t, c) in zip(without, totals)]
    chosen = counts.select("*", F.array(*marked).alias("marked")).where(F.array_contains("marked", True)).toArrow()
    tokens = np.asarray(chosen["token"]).view(np.uint64)
    order = np.argsort(tokens)
    by_group = np.array([np.asarray(chosen[g]) for g in groups], float).reshape(FOLDS, 2, -1)[:, :, order]
    marked = np.array(chosen["marked"].to_pylist(), bool).reshape(-1, FOLDS + 1)[order]

    def learned(fold: int, prior: float) -> tuple[ToxicityModel, np.ndarray]:
        """Weights from all folds but ``fold``, and the number of clean documents with each token."""
        own = marked[:, fold]
        clean, toxic = by_group[without[fold]].sum(0)[:, own]
        return ToxicityModel(tokens[order][own], log_odds(toxic, clean, totals[fold], prior)), clean

    models = [[learned(fold, prior)[0] for fold in range(FOLDS)] for prior in PRIORS]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Best segment of each document by every prior, with the weights of the other folds."""
        for batch in batches:
            folds = np.asarray(batch["_fold"])
            for fold in np.unique(folds):
                part = batch.filter(pa.array(folds == fold))
                tops, n = [], []
                for of_prior in models:
                    found = [(n, max((s for *_, s in parts), default=0.0)) for n, parts in _scan(part["_text"], of_prior[fold])]
                    n, top = zip(*found)
                    tops.append(top)
                yield pa.record_batch({
                    "toxic": np.asarray(part["_toxic"]).astype(np.int32), "fold": np.asarray(part["_fold"]), "n": np.array(n, np.int64),
                    "best": pa.array(np.array(tops, float).T.tolist(), pa.list_(pa.float64())),
                })

    # One narrow row per training document: max_rows bounds what comes to the driver.
    reached = training.mapInArrow(best, "toxic int, fold int, n long, best array<double>").toArrow()
    y, fold, n = (np.asarray(reached[c]) for c in ("toxic", "fold", "n"))
    top = np.array(reached["best"].to_pylist(), float).reshape(len(y), len(PRIORS))
    n = np.maximum(n, 1).astype(float)
    tried = []
    for k, prior in enumerate(PRIORS):
        x = np.zeros(len(y))
        for f in range(FOLDS):
            model, clean = learned(f, prior)
            others, own = (fold != f) & (y == 0), fold == f
            # The law of a fold comes from the other folds' documents, each scored without its own.
            x[own] = _with_law(model, clean, top[others, k], n[others]).evidence(top[own, k], n[own])
        tried.append((_loss(x, y), k, x))
    _, k, x = min(tried, key=lambda t: t[:2])
    model, clean = learned(FOLDS, PRIORS[k])
    model = _with_law(model, clean, top[y == 0, k], n[y == 0])
    model.slope, model.intercept = _calibrated(x, y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxic_passages (byte ranges and scores).

    Columns of these names are replaced; all others, whatever their names, stay.
    """
    docs = docs.drop("toxicity", "toxic_passages")
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema), "toxicity double", f"toxic_passages {PASSAGES}"])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_scan(batch["text"], model))
            best = np.array([max((s for *_, s in parts), default=0.0) for _, parts in rows], float)
            score = model.score(best, np.array([n for n, _ in rows], float))
            passages = pa.array([[dict(zip(("start", "end", "score"), p)) for p in parts] for _, parts in rows], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), passages], names=[*batch.schema.names, "toxicity", "toxic_passages"])

    return docs.mapInArrow(run, schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that saw four fifths of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(~_held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
