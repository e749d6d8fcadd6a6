"""Exact copies against a plain grouping of the normalised texts."""

import re
from collections import defaultdict

from pitwall.llm.exact_copies import find_exact_copies

LONG = "Over and over. " * 20_000
TEXTS = [
    None, "", "  \t\n", " ", "one two", "one  two", "one\x0b\ttwo", "one two ", "ONE two", "one two", LONG, LONG + "x", LONG.replace(" ", "\n"),
    *["the same line"] * 40, "the same line!", "x" * 300 + "a", "x" * 300 + "b", "x" * 300 + "a", "é", "é",
]


def test_copies_equal_plain_groups(spark):
    rows = [(7 * i % 101, text, f"note {i}", i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, head string, length long")
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, note, min(own), len(own), i == min(own)) for own in groups.values() for i, _, note, _ in rows if i in own}
    found = find_exact_copies(docs, ["head"])
    assert found.columns == ["doc_id", "head", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = sorted(map(tuple, find_exact_copies(docs).collect()), key=str)
    assert found == sorted([(None, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True), (None, None, 2, True), (None, None, 2, True)], key=str)


def test_no_documents(spark):
    assert find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
