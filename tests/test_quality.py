from collections import Counter

from pyspark.sql import functions as F

from pitwall.plans import quality
from pitwall.sources.tables import load_tables


def test_quarantine_chunked_expansion_equals_plain(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    plain = Counter(tuple(r) for r in quality.quarantine_rows(t).collect())
    # A chunk of 1 forces every repeated group through the split expansion.
    chunked = Counter(tuple(r) for r in quality.quarantine_rows(t, chunk=1).collect())
    assert plain == chunked
    assert sum(plain.values()) == t.results.count()


def test_quarantine_counts_repeats_and_keeps_one_clean_copy(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    clean, held = quality.quarantine_split(t)
    assert clean.count() + held.count() == t.results.count()
    assert clean.count() == clean.distinct().count()
    repeats = held.where(F.col("reason") == "repeat").drop("reason")
    # Every repeat is a copy of a clean row (set difference treats NULLs as equal).
    assert repeats.count() > 0
    assert repeats.distinct().subtract(clean).count() == 0
    assert set(r["reason"] for r in held.select("reason").distinct().collect()) <= set(quality.REASONS)
