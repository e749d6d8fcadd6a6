"""Personal data in texts: strict patterns, and candidates judged by boosted trees.

Four strict patterns (email, ip, card, phone) with their checks give the base
spans. Two looser generators propose every run of text that could be an address
with ``@`` or a longer number; they may overlap each other and the base spans.
Gradient-boosted trees learn from the corpus itself what base spans look like, by
format and context but without the parts that the strict patterns insist on. A
candidate apart from all base spans is added when its score passes a threshold
calibrated on held-out candidates.

Positions count code points; ends are exclusive. Only DataFrame functions and
Spark's own trees are used. A null or empty text has no spans. Repeated rows each
get their own result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns in the order of KINDS. Look-behinds and possessive repeats keep
#: long runs of letters or digits from being tried again at each character.
PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9]){13,}+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
#: What a text must contain for the pattern to be tried.
SIGNS = (r"@", r"[0-9]\.[0-9]", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", r"\+[0-9]")
#: Looser generators: kind proposed, pattern, sign.
PROPOSALS = (
    ("email", r"(?<![^\s<>\"'(,;:])[^\s<>\"'(,;:@]++@[^\s<>\"'),;:@]{3,}+", r"@"),
    ("phone", r"(?<![0-9A-Za-z.+])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,}+(?![0-9A-Za-z])", r"[0-9][^0-9]{0,2}[0-9][^0-9]{0,2}[0-9][^0-9]{0,2}[0-9]"),
)
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Share of accepted held-out candidates that must be base spans.
PRECISION = 0.98
#: Characters of context before and after a candidate.
CONTEXT = 16

#: Private-use characters that mark a match; a text that has them is matched with another in their place.
_OPEN, _CLOSE, _OTHER = "\ue000", "\ue001", "\ue002"
FEATURES = ["is_number", "n_chars", "n_digits", "n_dots", "n_spaces", "n_dashes", "n_brackets", "n_groups", "last_group", "n_letters", "after_word", "before_word", "after_quote", "after_equals", "after_colon"]


def _matches(text: Column, pattern: str, sign: str) -> Column:
    """Start, end, text and context of each match, leftmost first and without overlap."""
    marks = _OPEN + _CLOSE
    free = F.when(F.contains(text, F.lit(_OPEN)) | F.contains(text, F.lit(_CLOSE)), F.translate(text, marks, _OTHER * 2)).otherwise(text)
    parts = F.split(F.regexp_replace(free, F.lit(pattern), F.lit(f"{_OPEN}$0{_CLOSE}")), f"[{marks}]")

    def spans(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.length(p))
        until = lambda i: F.aggregate(F.slice(sizes, F.lit(1), i), F.lit(0), lambda a, n: a + n)
        return F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
            lambda i: F.struct(
                until(i).alias("start"), until(i + 1).alias("end"), F.get(parts, i).alias("text"),
                F.right(F.get(parts, i - 1), F.lit(CONTEXT)).alias("before"), F.left(F.get(parts, i + 1), F.lit(CONTEXT)).alias("after"),
            ),
        )

    none = "array<struct<start:int,end:int,text:string,before:string,after:string>>"
    # The split text is bound once, as the single element of an array.
    found = F.flatten(F.transform(F.array(parts), lambda p: F.when(F.size(p) > 2, spans(p)).otherwise(F.array().cast(none))))
    return F.when(text.rlike(sign), found).otherwise(F.array().cast(none))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    digits = F.split(F.reverse(_digits(text)), "")
    digits = F.filter(digits, lambda d: d != "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    n = F.length(_digits(text))
    checks = {
        "email": F.lit(True),
        "ip": text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": n.between(14, 19) & _luhn(text),
        "phone": n.between(10, 15),
    }
    return checks[kind]


def base_spans(text: Column) -> Column:
    """All valid matches of the strict patterns, by start and then by kind: start, kind (its place in KINDS), end."""

    def spans(i: int) -> Column:
        valid = F.filter(_matches(text, PATTERNS[i], SIGNS[i]), lambda m: _valid(KINDS[i], m["text"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end")))

    return F.array_sort(F.concat(*map(spans, range(len(KINDS)))))


def _proposals(text: Column) -> Column:
    def candidates(kind: str, pattern: str, sign: str) -> Column:
        fields = lambda m: [m[name].alias(name) for name in ("start", "end", "text", "before", "after")]
        # A number too long for a phone is proposed as a card.
        proposed = lambda m: F.when(F.length(_digits(m["text"])) > 15, KINDS.index("card")).otherwise(KINDS.index(kind)) if kind == "phone" else F.lit(KINDS.index(kind))
        return F.transform(_matches(text, pattern, sign), lambda m: F.struct(proposed(m).alias("kind"), *fields(m)))

    return F.concat(*(candidates(*proposal) for proposal in PROPOSALS))


def _described(candidates: DataFrame) -> DataFrame:
    """Format and context features; a leading plus and check digits are left out on purpose."""
    text, before, after = F.regexp_replace("c.text", r"^\+", ""), F.col("c.before"), F.col("c.after")
    n = lambda pattern: F.regexp_count(text, F.lit(pattern))
    values = [
        F.col("c.kind") != 0, F.length(text), n("[0-9]"), n(r"\."), n(" "), n("-"), n("[()]"), n("[0-9]+"),
        F.length(F.regexp_extract(text, "([0-9]*)[^0-9]*$", 1)), n("[A-Za-z]"),
        before.rlike(r"[A-Za-z]\W*$"), after.rlike(r"^\W*[A-Za-z]"), before.rlike("[\"']$"), before.rlike(r"=\s*[\"']?$"), before.rlike(r":\s*$"),
    ]
    return candidates.withColumns({name: value.cast("double") for name, value in zip(FEATURES, values)})


def _assembled(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described).drop(*FEATURES)


def _accepted(candidates: DataFrame) -> DataFrame:
    """(_row, kind, start, end) of the candidates added by the trees."""
    spark = candidates.sparkSession
    nothing = spark.createDataFrame([], "_row long, kind int, start int, end int")
    # Candidates that look alike are one row, weighted by their number, so that all of them count.
    held = (F.pmod(F.xxhash64("_row", "c.start", "c.kind"), F.lit(4)) == 0).alias("held")
    alike = _described(candidates).groupBy(*FEATURES, "label", held).agg(F.count("*").cast("double").alias("weight"))
    training = stage(alike, "span-training")
    kinds = {(r["held"], r["label"]) for r in training.select("held", "label").distinct().collect()}
    if len(kinds) < 4:
        return nothing
    training = _assembled(training)
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="weight").fit(training.where("not held"))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    # The lowest score above which held-out candidates are base spans often enough. Ten small
    # trees give few different scores, whatever the number of candidates.
    scores = trees.transform(training.where("held")).groupBy(probability.alias("p"))
    scores = scores.agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right")).collect()
    threshold, n, right = None, 0.0, 0.0
    for row in sorted(scores, key=lambda r: -r["p"]):
        n, right = n + row["n"], right + row["right"]
        if right >= PRECISION * n:
            threshold = row["p"]
    if threshold is None:
        return nothing
    judged = trees.transform(_assembled(_described(candidates.where("label = 0")))).where(probability >= max(threshold, 0.5))
    return judged.select("_row", "c.kind", "c.start", "c.end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans, text_key) for every row of ``docs`` (doc_id, text).

    base holds the strict spans and spans all, both as arrays of start, kind and
    end in text order. text_key is a hash of the text they belong to.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), base_spans(text).alias("base"), _proposals(text).alias("_candidates")).withColumn("_row", F.monotonically_increasing_id()),
        "span-candidates",
    )
    near = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start")))
    candidates = rows.select("_row", "base", F.explode("_candidates").alias("c")).select("_row", "c", near.cast("double").alias("label"))
    added = _accepted(candidates).groupBy("_row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("_added"))
    every = F.when(F.col("_added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "_added")))
    return rows.drop("_candidates").join(added, "_row", "left").select("doc_id", "text_key", "base", every.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in text replaced by its kind in brackets."""
    spans = find_personal_data(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_text_key"])
    # The caller's columns travel in one struct, so that their names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("_text"))
    joined = rows.join(spans, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_text") == F.col("_text_key")), "left")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        """Copy the text up to the span; of overlapping spans the later ones only extend the gap."""
        gap = F.greatest(span["start"] - done["at"], F.lit(0))
        name = F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
        copied = F.concat(done["out"], F.substring(F.col("_text"), done["at"] + 1, gap), F.when(span["start"] >= done["at"], F.concat(F.lit("["), name, F.lit("]"))).otherwise(F.lit("")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), copied.alias("out"))

    clean = F.aggregate("_spans", start, step, lambda done: F.concat(done["out"], F.substring(F.col("_text"), done["at"] + 1, F.length("_text"))))
    text = F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("_text"))
    return joined.select(*(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of strict spans of each kind, their digest, and all spans of every document."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
