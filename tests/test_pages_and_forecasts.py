"""Dashboard pages, revisions by late results and next-contest forecasts on worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators.ledger_store import LedgerStore
from pitwall.operators.replay import rating_replay
from pitwall.plans.forecasts import next_contest_forecast
from pitwall.plans.revisions import ledger_revisions
from pitwall.session import new_work_dir
from tests.builders import ledger_dict, snapshot

ROUNDS = [["a/X:1", "b/Y:2"], ["a/X:2", "b/Y:1", "c/Y:3"], ["a/X:1", "c/Y:1"], ["a/X:1"], []]


@pytest.fixture(scope="module")
def feed(spark):
    t = snapshot(spark, ROUNDS)
    store = LedgerStore(spark, new_work_dir(spark, "test-store"))
    store.replace(rating_replay(spark, t))
    return t, store


def test_revisions_name_what_late_rows_changed(spark, feed):
    t, _ = feed
    late = dt.datetime(2001, 1, 1)
    received = F.when((F.col("contest_id") == 1002) & (F.col("competitor_id") == "c"), F.lit(late).cast("timestamp_ntz")).otherwise(F.col("received_at"))
    t = t.replace(results=t.results.withColumn("received_at", received))
    store = LedgerStore(spark, new_work_dir(spark, "test-store"))
    store.replace(rating_replay(spark, t))
    found = {(r.kind, r.entity_id, r["round"]): (r.is_new, r.rating_before, r.rating_after) for r in ledger_revisions(t, store, late).collect()}
    before = ledger_dict(rating_replay(spark, t.replace(results=t.results.where(F.col("received_at") < F.lit(late).cast("timestamp_ntz")))))
    after = ledger_dict(store.ledgers())
    assert found["competitor", "c", 2] == (True, None, after["competitor", "c", 2][1])
    assert set(found) == {k for k in after if k not in before or after[k][1] != before[k][1]}
    assert all(old == before[k][1] for k, (new, old, _) in found.items() if not new)
    assert ledger_revisions(t, store, dt.datetime(2002, 1, 1)).isEmpty()


def test_forecast_of_the_next_contest(spark, feed):
    t, store = feed
    rows = {r.competitor_id: r for r in next_contest_forecast(t, store.state()).collect()}
    # The latest contest with two competitors is the third; the fifth has no results yet.
    assert {(c, r.team_id, r.contest_id) for c, r in rows.items()} == {("a", "X", 1005), ("c", "Y", 1005)}
    a, c = rows["a"], rows["c"]
    gap = (c.competitor_rating + c.team_rating - a.competitor_rating - a.team_rating) / 2
    assert a.expected == pytest.approx(1 / (1 + 10 ** (gap / 400)))
    assert a.competitor_rating == 1000  # the fourth contest had no opponent, which resets a
    assert a.expected + c.expected == pytest.approx(1)
    assert {a.expected_rank, c.expected_rank} == {1, 2}
