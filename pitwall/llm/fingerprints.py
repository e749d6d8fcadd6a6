"""Document fingerprints by consistent weighted sampling of word pairs.

A text is a weighted set: its pairs of neighbouring words with their counts. For
every sample each pair draws two gamma variables, r and c, and a shift b between 0
and 1 from its hash. Its count n is rounded down on a scale of steps r shifted by b,
to step t = floor(ln(n) / r + b), and the pair gets the value
c * exp(-r * (t - b + 1)). The smallest value of the text is kept. Two texts keep the
same value with a probability equal to their generalised Jaccard similarity (summed
smaller over summed larger counts), so the share of equal samples estimates it; its
standard error is at most 0.5 / sqrt(``SAMPLES``).

The gamma variables are sums of two exponential ones, c = x + x' and r = e + e' with
e = ln(c / x) and b = e' / r. The value then is x * exp(-r * t), which is just x for a
pair that occurs once: such pairs, by far the most, need no logarithms. Values are
stored as 1 - exp(-value), evenly spread over 32 bits for a single pair.

Only DataFrame functions are used, and a document is sampled where its text lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.ordering import with_next
from pitwall.llm.tables import read, stage

SAMPLES = 64
#: Parts that texts are dealt into for each shuffle partition.
PARTS = 4
_HALF = 0xFFFFFFFF
_RANGE = float(1 << 32)
#: Taken from each value, so that it fits four bytes.
_ZERO = 1 << 31


def _weighted(once: Column, n: Column) -> Column:
    """The value of a pair that occurs ``n`` times, from the value it has when it occurs once."""
    more = F.xxhash64(once)
    exponential = lambda bits: -F.log((bits + 0.5) / _RANGE)
    x, x2 = -F.log1p(-(once + 0.5) / _RANGE), exponential(more.bitwiseAND(F.lit(_HALF)))
    e2 = exponential(F.shiftrightunsigned(more, 32))
    r = F.log1p(x2 / x) + e2
    t = F.floor((F.log(n) + e2) / r)
    # Below this count t is 0.
    return F.when(n < 1 + x2 / x, once).otherwise(F.floor(-F.expm1(-x * F.exp(-r * t)) * _RANGE))


def _values(term: str, n: str, samples: int) -> list[Column]:
    """The value of a term that occurs ``n`` times, for each sample; two samples share a hash."""
    values = []
    for i in range(0, samples, 2):
        # An odd constant times i differs in many bits from one i to the next.
        salted = F.xxhash64(F.col(term).bitwiseXOR(F.lit(i * 0x9E3779B97F4A7 + 1)))
        values += [salted.bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(salted, 32)]
    return [F.when(F.col(n) == 1, v).otherwise(_weighted(v, F.col(n))) for v in values[:samples]]


def sample_texts(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """(keys, samples) for every row of ``texts`` (keys, text) that has a word.

    ``keys`` identify a row. If ``texts`` is already dealt by one of them, nothing
    is shuffled.
    """
    hashed = F.transform(F.split(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    pairs = (
        texts.select(*keys, hashed.alias("_w")).select(*keys, "_w", F.posexplode_outer("_w").alias("_at", "_word"))
        .select(*keys, F.xxhash64(F.coalesce(F.get("_w", F.col("_at") - 1), F.lit(0)), "_word").alias("_term"))
    )
    counted = pairs.groupBy(*keys, "_term").agg(F.count("*").alias("_n"))
    least = [F.min(v).alias(f"_{i}") for i, v in enumerate(_values("_term", "_n", samples))]
    return counted.groupBy(*keys).agg(*least).select(*keys, F.array(*((F.col(f"_{i}") - _ZERO).cast("int") for i in range(samples))).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints, from 0 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(samples: Column) -> Column:
    """The fingerprint as hexadecimal text, eight digits for each sample."""
    return F.concat_ws("", F.transform(samples, lambda x: F.lpad(F.hex(x.cast("long") + _ZERO), 8, "0")))


def edited_fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text ends with the beginning of the next document (by id; the
    first follows the last) in place of its own last quarter. Null texts count as
    empty, and all texts without words share one fingerprint. Of rows with the
    same doc_id one counts, chosen by a hash of its text; rows without one are left out.
    """
    # Small parts, so that the word pairs of a part can be counted in memory.
    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_key", F.xxhash64("text"))
    texts = known.repartition(parts, "doc_id").groupBy("doc_id").agg(F.min(F.struct("_key", "text")).alias("s")).select("doc_id", "s.text")
    # Lengths are told apart by the same key, so that no text is shuffled for them.
    lengths = known.groupBy("doc_id").agg(F.min(F.struct("_key", F.length("text").alias("n"))).alias("s")).select("doc_id", F.col("s.n").alias("_n"))
    links = stage(with_next(lengths, "doc_id", "next_id"), "next-documents")
    # The start of each document, sent to the one before it.
    starts = (
        texts.withColumnRenamed("doc_id", "next_id").join(links, "next_id")
        .select("doc_id", "next_id", F.left("text", F.floor(F.col("_n") / 4).cast("int")).alias("_start"))
    )
    n = F.length("text")
    both = texts.join(starts, "doc_id").withColumn("edited", F.concat(F.left("text", (n - F.floor(n / 4)).cast("int")), "_start"))
    versions = F.explode(F.array(F.struct(F.lit(False).alias("edit"), "text"), F.struct(F.lit(True).alias("edit"), F.col("edited").alias("text")))).alias("v")
    sampled = sample_texts(both.select("doc_id", versions).select("doc_id", "v.edit", "v.text"), ["doc_id", "edit"], samples)
    pick = lambda edit: F.first(F.when(F.col("edit") == edit, F.col("samples")), ignorenulls=True)
    facts = both.select("doc_id", "next_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    found = stage(facts.join(sampled.groupBy("doc_id").agg(pick(False).alias("_own"), pick(True).alias("_edited")), "doc_id"), "fingerprints")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("_own").alias("_next"))
    return found.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"), as_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"), likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions, with their likeness."""
    return edited_fingerprints(read(spark, folder, "documents").select("doc_id", "text"))
