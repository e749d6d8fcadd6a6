"""URL filtering by listed rules and by association rules mined from labelled URLs.

A listed rule names a host and a path prefix and fits all subdomains. URLs that
no listed rule fits are judged by mined rules: FP-growth finds the token
combinations frequent among labelled URLs, those that point to one verdict with
enough confidence are kept, and the surest that a URL contains decides. Tokens that
always occur together among labelled URLs count as one item. A token that points to one
verdict in all of them is a rule alone: no combination with it could be surer or more
frequent, so none is mined. Both kinds of rules are found by an index on one of their parts, never by trying all.

A null URL or one without ``://`` has an empty host and path and no tokens. URLs
that no rule fits get the verdict most labelled URLs have (allow without
labels). Repeated rows each get a verdict.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, stage

#: (host, path prefix, verdict) of each listed rule.
LISTED = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Share of labelled URLs that must hold a mined combination.
MIN_SUPPORT = 0.01
#: Share of the URLs holding it that must have the verdict.
MIN_CONFIDENCE = 0.8
VERDICTS = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path up to the query or fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct host labels, path parts and query keys, each marked by where it stands."""
    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#?]+)="), 1)
    marked = lambda mark, parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), p))
    return F.array_distinct(F.concat(marked("host:", F.split(host, r"\.")), marked("path:", F.split(path, "/")), marked("key:", query)))


def listed_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(_row, rule, listed) of the longest rule that fits; ``urls`` has _row, host and path."""
    # No rule names more host labels than this, so no longer host ending is looked up.
    deepest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))), lambda n: F.concat_ws(".", F.slice(labels, -n, n)))
    length = F.length("rule_host") + F.length("rule_path")
    return (
        urls.where("host <> ''").select("_row", "path", F.explode(ends).alias("rule_host")).join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("_row").agg(F.max(F.struct(length.alias("n"), F.concat("rule_host", "rule_path").alias("rule"), F.col("verdict").alias("listed"))).alias("r"))
        .select("_row", "r.rule", "r.listed")
    )


def frequent_items(labelled: DataFrame, min_support: float) -> DataFrame:
    """(token, item, n, only) of each frequent token of ``labelled`` (_row, tokens, verdict).

    Tokens found in exactly the same n URLs, told by two 64-bit sums, share an item.
    ``only`` is the verdict of these URLs if they all have the same.
    """
    least = min_support * labelled.count()
    sums = [F.bit_xor(F.xxhash64("_row", F.lit(i))).alias(f"_s{i}") for i in range(2)]
    only = F.when(F.min("verdict") == F.max("verdict"), F.min("verdict")).alias("only")
    tokens = labelled.select("_row", "verdict", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), only, *sums).where(F.col("n") >= least)
    items = tokens.groupBy("n", "_s0", "_s1").agg(F.min("token").alias("item"))
    return tokens.join(items, ["n", "_s0", "_s1"]).select("token", "item", "n", "only")


def itemised(urls: DataFrame, items: DataFrame) -> DataFrame:
    """(_row, tokens): the distinct items of each URL of ``urls`` (_row, tokens)."""
    found = urls.select("_row", F.explode("tokens").alias("token")).join(items, "token")
    return found.groupBy("_row").agg(F.array_sort(F.collect_set("item")).alias("tokens"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) mined from ``labelled`` (tokens, verdict)."""
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    found = stage(FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items).freqItemsets, "url-combinations")
    verdict = F.filter("items", lambda x: x.startswith("verdict:"))
    found = found.select(F.array_sort(F.filter("items", lambda x: ~x.startswith("verdict:"))).alias("tokens"), F.get(verdict, F.lit(0)).alias("verdict"), "freq")
    plain = found.where("verdict is null").select("tokens", F.col("freq").alias("_all"))
    return (
        found.where("verdict is not null and size(tokens) > 0").join(plain, "tokens")
        .select("tokens", F.substring_index("verdict", ":", -1).alias("verdict"), (F.col("freq") / F.col("_all")).alias("confidence"), F.col("freq").alias("support"))
        .where(F.col("confidence") >= min_confidence)
    )


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(_row, mined, confidence) of the surest rule whose tokens a URL holds; ``urls`` has _row and tokens.

    Of equally sure rules the one that more labelled URLs support decides.
    """
    tokens = rules.select(F.explode("tokens").alias("_t")).groupBy("_t").agg(F.count("*").alias("_n"))
    numbered = rules.withColumn("_id", F.xxhash64("tokens", "verdict"))
    # A rule is filed under the token that the fewest rules use.
    filed = numbered.select("_id", F.explode("tokens").alias("_t")).join(tokens, "_t").groupBy("_id").agg(F.min_by("_t", F.struct("_n", "_t")).alias("token"))
    index = numbered.join(filed, "_id").select("token", F.col("tokens").alias("_all"), "verdict", "confidence", "support")
    surest = F.max(F.struct("confidence", "support", F.size("_all").alias("n"), "verdict")).alias("r")
    return (
        urls.select("_row", "tokens", F.explode("tokens").alias("token")).join(index, "token")
        .where(F.size(F.array_except("_all", "tokens")) == 0)
        .groupBy("_row").agg(surest).select("_row", F.col("r.verdict").alias("mined"), "r.confidence")
    )


def judge_urls(pages: DataFrame, listed: tuple[tuple[str, str, str], ...] = LISTED, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """page_id, host, path, rule, verdict and confidence for every row of ``pages`` (page_id, url).

    The URLs that a listed rule decides are the labels the other rules are mined
    from.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = stage(urls.select("page_id", "host", "path", url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")).withColumn("_row", F.monotonically_increasing_id()), "urls")
    rules = pages.sparkSession.createDataFrame(list(listed), "rule_host string, rule_path string, verdict string")
    known = stage(urls.join(listed_verdicts(urls, rules), "_row", "left"), "listed-urls")
    labels = {r["listed"]: r["count"] for r in known.where("listed is not null").groupBy("listed").count().collect()}
    usual = max(VERDICTS, key=lambda v: (labels.get(v, 0), v == "allow"))
    if labels:
        labelled, open_urls = known.where("listed is not null").select("_row", "tokens", F.col("listed").alias("verdict")), known.where("listed is null")
        items = stage(frequent_items(labelled, min_support), "url-items")
        # URLs without a frequent item stay, as shares are taken of all labelled URLs.
        training = labelled.select("_row", "verdict").join(itemised(labelled, items.where("only is null")), "_row", "left")
        training = training.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
        alone = items.where("only is not null").select(F.array("item").alias("tokens"), F.col("only").alias("verdict"), F.lit(1.0).alias("confidence"), F.col("n").alias("support")).distinct()
        mined = stage(mine_rules(training, min_support, min_confidence).unionByName(alone), "url-rules")
        known = known.join(mined_verdicts(itemised(open_urls, items), mined), "_row", "left")
    else:
        known = known.withColumns({"mined": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    return known.select("page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit(usual)).alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"))
