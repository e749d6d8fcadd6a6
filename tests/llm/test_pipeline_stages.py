"""Stages of the corpus pipeline, on texts made up for the tests."""

from itertools import takewhile

from corpus_pipeline import drop_copies
from tests.test_plans import plan_text


def test_texts_that_are_no_copies_are_not_shuffled(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (2, text("b")), (3, text("a") + " more"), (4, text("c")), (4, text("c")), (5, None), (None, text("d")), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_copies(spark, docs, "")
    assert sorted(kept.collect(), key=str) == sorted([(1, text("a")), (2, text("b")), (4, text("c")), (5, None), (None, text("d"))], key=str)
    after = plan_text(kept).split("Union\n")[1].splitlines()
    plain = "".join(takewhile(lambda line: line.strip().startswith(":"), after))
    assert "Scan" in plain and "Exchange" not in plain
