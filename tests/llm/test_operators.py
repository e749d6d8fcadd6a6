"""Corpus operators against plain versions of the same rules, on small made-up texts."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import jaccard_join, language_model, personal_data
from pitwall.llm.decontamination import find_items
from pitwall.llm.fingerprints import edited_fingerprints, likeness, sample_texts
from pitwall.llm.jaccard_join import similar_documents
from pitwall.llm.language_model import score_fluency
from pitwall.llm.mixing import plan_mix, training_order
from pitwall.llm.personal_data import find_personal_data, redact
from pitwall.llm.repeats import remove_repeats
from pitwall.llm.suffixes import suffix_ranks
from pitwall.llm.token_counts import context_limits
from pitwall.llm.toxicity import MIN_Z, _deviation, fit_toxicity, log_odds, maximal_segments, score_toxicity
from pitwall.llm.tables import stage
from pitwall.llm.url_rules import judge_urls

RNG = np.random.default_rng(7)
WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, source string, size string"


def _text(n):
    return " ".join(RNG.choice(WORDS, n))


def _rows():
    """Odd rows (null, empty, one word, copies, a very long text) and near copies, all made up."""
    base, long = _text(120), _text(6000)
    near = [" ".join("x" if i == k else w for i, w in enumerate(base.split())) for k in (3, 40, 90)]
    texts = [None, "", "  \t", "one", "One", "a b c d", "é ü\n" * 60, base, *near, base, base + " tail", long, long[2000:], _text(80), _text(80)]
    return [(i * 3, t, [None, "a", "b"][i % 3], "other") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_documents_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = _words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_whole_sets_travel_only_for_similar_texts(spark, monkeypatch):
    seen = []
    plausible = jaccard_join._plausible
    monkeypatch.setattr(jaccard_join, "_plausible", lambda *args: seen.append(plausible(*args)) or seen[-1])
    base = [f"v{i}" for i in range(1500)]
    other = lambda k, n: " ".join([*base[: 200 * k], *(f"r{k}-{i}" for i in range(n)), *base[200 * k + n :]])
    texts = [" ".join(base), other(1, 20), *(other(k, 200) for k in range(2, 7))]
    # Texts 2 to 6 are similar to the first two (about 0.75) and to each other (0.57), but not enough.
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}
    assert sum(pairs.count() for pairs in seen) <= 11  # of 21; none of the 10 among texts 2 to 6


def _assert_repeats_equal_a_scan(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        want[i] = (len(data), len(gone), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest())
    got = {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), r["kept_sha256"]) for r in remove_repeats(docs).collect()}
    assert got == want


def test_repeats_equal_a_scan_of_all_strings(docs, rows):
    _assert_repeats_equal_a_scan(docs, rows)


def test_short_texts_of_one_repeated_line(spark):
    # Five different lines of each length, as where a line's hashes are smallest matters.
    letters = list("abcdefghijklmnopqrstuvwxyz")
    lines = ["".join(RNG.choice(letters, n - 1)) + "\n" for n in (50, 51, 52) for _ in range(5)]
    rows = [(i, 3 * line) for i, line in enumerate(lines)]
    _assert_repeats_equal_a_scan(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_suffix_ranks_equal_a_plain_sort():
    for n in range(30):
        text = RNG.integers(1, 4, n)
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        assert suffix_ranks(text)[order].tolist() == list(range(n))


def test_edited_texts_and_equal_fingerprints(docs, rows):
    got = {r["doc_id"]: r for r in edited_fingerprints(docs).collect()}
    texts = [(i, t or "") for i, t, *_ in rows]
    for k, (i, text) in enumerate(texts):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(k + 1) % len(texts)][1][:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert all(got[i]["fingerprint"] == got[j]["fingerprint"] for j, other in texts if other == text)
        assert 0 <= got[i]["near_next"] <= 1


def test_likeness_is_close_to_the_similarity_of_word_pair_counts(spark):
    likenesses = []
    for i in range(40):
        texts = [" ".join(f"{i}w{k}" for k in range(n)) for n in (300, 240)]
        likenesses.append((i, *texts))
    pairs = spark.createDataFrame(likenesses, "i int, a string, b string")
    a, b = (sample_texts(pairs.selectExpr("i", f"{c} AS text"), ["i"]).withColumnRenamed("samples", c) for c in "ab")
    got = [r[0] for r in a.join(b, "i").select(likeness("a", "b")).collect()]
    # The true similarity is 0.8.
    assert len(got) == 40 and abs(np.mean(got) - 0.8) < 0.03 and np.sqrt(np.mean((np.array(got) - 0.8) ** 2)) < 0.07


def test_likeness_follows_the_counts_of_repeated_pairs(spark):
    # Both texts of a pair hold the same word pairs; only their counts differ.
    counts = [(RNG.integers(1, 9, 60), RNG.integers(1, 9, 60)) for _ in range(40)]
    text = lambda i, ns: " ".join(f"{i}w{k}" for k, n in enumerate(ns) for _ in range(n))
    rows = [(i, text(i, a), text(i, b)) for i, (a, b) in enumerate(counts)]
    pairs = spark.createDataFrame(rows, "i int, a string, b string")
    a, b = (sample_texts(pairs.selectExpr("i", f"{c} AS text"), ["i"]).withColumnRenamed("samples", c) for c in "ab")
    got = dict(a.join(b, "i").select("i", likeness("a", "b")).collect())

    def similarity(a, b):
        a, b = (Counter(pairwise(["", *t.split()])) for t in (a, b))
        return (a & b).total() / (a | b).total()

    errors = [got[i] - similarity(a, b) for i, a, b in rows]
    assert abs(np.mean(errors)) < 0.03 and np.sqrt(np.mean(np.square(errors))) < 0.09


def test_benchmark_items_are_found_in_long_texts(spark, rows):
    items = [(1, _text(30)), (2, _text(200)), (3, None), (4, "")]
    placed = [(1, f"{_text(3000)} {items[0][1]} {_text(3000)}"), (2, items[1][1]), (3, _text(50)), (4, None)]
    found = find_items(spark.createDataFrame(placed, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 2)}


def test_short_benchmark_items_are_found_in_all_documents(spark):
    items = [(n, " ".join(f"item{n}x{k}" for k in range(n))) for n in range(1, 7)]
    placed = [(i, f"{_text(40 + i % 16)} {items[i % 6][1]} {_text(40)}") for i in range(600)]
    found = find_items(spark.createDataFrame(placed, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    # Items of six words have two shingles and may be missed by chance, but rarely.
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    want = {(i, i % 6 + 1) for i in range(600)}
    assert got <= want and all(n == 6 for _, n in want - got) and len(want - got) <= 2


def test_fluency_prefers_pairs_seen_elsewhere(spark):
    texts = [(1, "the cat sat"), (2, "the cat sat"), (3, "sat the cat"), (4, None)]
    got = {r["doc_id"]: r for r in score_fluency(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert math.isclose(got[1]["log_score"], math.log(1 / 3) + math.log(2 / 2) + math.log(1 / 2))
    assert got[4]["n_words"] == 0 and got[4]["mean_log_score"] is None


@pytest.mark.parametrize("rare", [1e-6, 0.003, 0.1, 1.1])
def test_fluency_counts_all_words_however_rare(docs, rows, monkeypatch, rare):
    monkeypatch.setattr(language_model, "RARE", rare)
    texts = {i: _words(t) for i, t, *_ in rows} | {1: "one one one two one".split(), 2: "one one two".split()}
    words = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in pairwise(t))
    want = {}
    for i, text in texts.items():
        own = Counter(pairwise(text))
        want[i] = math.log(words[text[0]] / words.total()) if text else 0
        for a, b in pairwise(text):
            n = own[a, b]
            want[i] += math.log((pairs[a, b] - n) / (words[a] - n) if pairs[a, b] > n else 0.4 * words[b] / words.total())
    more = docs.sparkSession.createDataFrame([(1, "one one one two one"), (2, "one one two")], "doc_id long, text string")
    got = {r["doc_id"]: r["log_score"] for r in score_fluency(docs.select("doc_id", "text").union(more)).collect()}
    assert got == pytest.approx(want)


def test_mix_meets_its_targets(docs):
    plan = plan_mix(docs).toPandas()
    for _, part in plan.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 1 and part.target.iloc[0] <= 3 * part["size"].sum()
    assert (plan.taken <= 3 * plan["size"]).all() and math.isclose(plan.groupby("source", dropna=False).target.first().sum(), plan["size"].sum())
    order = training_order(docs).toPandas()
    assert order.position.is_monotonic_increasing and order.words_used.sum() == plan.taken.sum()
    assert sorted(order.position) == sorted(use["position"] for uses in plan.uses for use in uses)


def test_sources_follow_their_schedules(spark):
    rows = [(i, "a b c d e", "xy"[i % 2]) for i in range(2000)]
    order = training_order(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1.0, 1.0), (0.5, -0.5)).toPandas()
    # With a slope of 0.5, the first half of the run takes 3/8 of a source; with -0.5 it takes 5/8.
    first = order[order.position < 5000].groupby("source").words_used.sum()
    assert first.x == pytest.approx(1875, rel=0.02) and first.y == pytest.approx(3125, rel=0.02)


def test_columns_with_the_names_of_helpers_stay(spark):
    names = ["_key", "_t", "_text", "_spans", "_id", "row", "size", "target", "uses", "offset"]
    # A made-up address.
    docs = spark.createDataFrame([(1, "write to a@b.example", "s", *names)], ", ".join(["doc_id long, text string, source string", *(f"{n} string" for n in names)]))
    for run in (redact, training_order):
        got = run(docs).first()
        assert [got[n] for n in names] == names


def test_personal_data_patterns_and_redaction(spark):
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com x 10.0.0.255 y 10.0.0.256 z 4111 1111 1111 1111 t +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = {r["doc_id"]: [text[s["start"] : s["end"]] for s in r["base"]] for r in find_personal_data(docs).collect()}
    assert spans == {1: ["a.b@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"], 2: [], 3: []}
    clean = {r["doc_id"]: r["text"] for r in redact(docs.selectExpr("*", "'kept' AS spans")).where("spans = 'kept'").collect()}
    assert clean == {1: "é [email] x [ip] y 10.0.0.256 z [card] t [phone].", 2: None, 3: ""}


def test_trees_add_numbers_that_strict_patterns_miss(spark):
    # Made-up numbers. Two phones lack the plus sign; order numbers have another format and context.
    rows = [(i, f"please call +1 (555) 010-{i:04d} today") for i in range(400)]
    rows += [(i, f"order={i}00{i}00{i} was sent") for i in range(400, 600)] + [(i, f"please call 1 (555) 010-{i:04d} today") for i in (600, 601)]
    got = {r["doc_id"]: (len(r["base"]), len(r["spans"])) for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[600] == got[601] == (0, 1) and got[0] == (1, 1) and all(got[i] == (0, 0) for i in range(400, 600))


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    # Made-up numbers, more than a sample of 20,000 would hold.
    docs = spark.range(20_500).selectExpr("id AS doc_id", "concat('call +1 (555) 01', lpad(id, 5, '0')) AS text")
    seen = {}
    monkeypatch.setattr(personal_data, "stage", lambda df, label: seen.setdefault(label, stage(df, label)))
    find_personal_data(docs)
    assert seen["span-training"].selectExpr("sum(weight)").first()[0] == 20_500


def test_listed_url_rules_and_odd_urls(spark):
    urls = ["http://a.example.com/en/1", "http://www.example.com/en/1", "HTTP://B.COM/x?y#z", "https://x.net/es/", "no url", None, "http://q.org/en/9"]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["example.com/en/", "www.example.com/en/", "com/", "net/es/", None, None, None]
    assert (got[2]["host"], got[2]["path"], got[5]["host"]) == ("b.com", "/x", "") and got[6]["verdict"] in ("allow", "block")


def test_urls_with_many_common_parts(spark):
    common = "/".join(f"part{k}" for k in range(25))
    urls = [f"http://x{i}.net/{'es' if i % 2 else 'en'}/{common}" for i in range(40)] + [f"http://x{i}.com/{i}" for i in range(40)] + [f"http://y.org/{common}", "http://y.org/es/part3"]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert len(got) == 82 and got[81] == "block"


def test_url_rules_use_every_frequent_part_of_long_urls(spark):
    parts = [f"part{k}" for k in range(20)]
    start = ["p/q", "p", "q"]  # only both together are blocked; each is more frequent than any other part
    urls = [f"http://shop.net/{start[i % 3]}/" + "/".join(RNG.permutation(parts)[:12]) for i in range(90)] + ["http://x.org/p/q", "http://x.org/p"]
    listed = (("net", "/", "allow"), ("net", "/p/q/", "block"))
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), listed, min_support=0.2).collect()
    got = {r["page_id"]: r["verdict"] for r in rows}
    assert (got[90], got[91]) == ("block", "allow")


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 3, 3, 10, 5000, 9000]
    rows = context_limits(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert {r["context_limit"]: (r["docs_within"], r["kept_tokens"]) for r in rows} == {n: (sum(x <= n for x in lengths), sum(min(x, n) for x in lengths)) for n in lengths}


def test_maximal_segments_and_held_out_toxicity(spark):
    assert maximal_segments(np.array([0, 1, 2]), np.array([2.0, -1.0, 2.0]), 0.0) == [(0, 2, 3.0)]
    assert maximal_segments(np.array([0, 1, 2]), np.array([1.0, -5.0, 2.0]), 0.0) == [(0, 0, 1.0), (2, 2, 2.0)]
    # "foul" stands for a toxic word.
    texts = [(i, _text(40) + (" foul foul" if i % 4 == 0 else "")) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and scores[400] < 0.5


def test_tokens_of_toxic_documents_only_carry_weight(spark):
    counts = spark.createDataFrame([(21, 0), (8, 0), (1, 0), (0, 20), (10, 90)], "toxic long, clean long")
    z = [r[0] for r in counts.select(_deviation(F.col("toxic"), F.col("clean"), 0.1)).collect()]
    assert min(z[:2]) >= MIN_Z and max(np.abs(z[2:])) < MIN_Z and z[3] < 0 and abs(z[4]) < 1e-6
    weights = log_odds(np.array([21.0, 8.0, 1.0]), np.zeros(3), (10_000, 90_000), 1.0)
    assert weights[0] > weights[1] > weights[2] > 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for run in (similar_documents, remove_repeats, edited_fingerprints, score_fluency, plan_mix, training_order, find_personal_data, redact):
        assert run(none).count() == 0
