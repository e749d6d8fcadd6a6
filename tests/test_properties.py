"""Properties of the rating model that must hold for any input."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.fold import contest_scores
from pitwall.operators.replay import commit_ledgers, rating_replay
from pitwall.sources.tables import load_tables


def _brute_scores(strength, competitor, position, scale):
    n = len(strength)
    out = []
    for i in range(n):
        actual = expected = 0.0
        opponents = 0
        for j in range(n):
            if competitor[i] == competitor[j]:
                continue
            opponents += 1
            expected += 1.0 / (1.0 + 10 ** ((strength[j] - strength[i]) / scale))
            actual += 1.0 if position[i] < position[j] else 0.5 if position[i] == position[j] else 0.0
        out.append((actual, expected, opponents))
    return out


entries = st.lists(
    st.tuples(
        st.floats(min_value=500, max_value=1500, allow_nan=False),
        st.integers(min_value=0, max_value=6),
        st.integers(min_value=1, max_value=8),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=200, deadline=None)
@given(entries)
def test_contest_scores_match_pairwise_definition(rows):
    strength = np.array([r[0] for r in rows])
    competitor = np.array([r[1] for r in rows])
    position = np.array([float(r[2]) for r in rows])
    actual, expected, opponents, squared = contest_scores(strength, competitor, position, 400.0)
    brute = _brute_scores(strength, competitor, position, 400.0)
    for k, (a, e, n) in enumerate(brute):
        assert math.isclose(actual[k], a, abs_tol=1e-9)
        assert math.isclose(expected[k], e, abs_tol=1e-9)
        assert opponents[k] == n
    pairs = int(opponents.sum())
    # Each unordered pair contributes 1 to both sums.
    assert math.isclose(actual.sum(), pairs / 2, abs_tol=1e-9)
    assert math.isclose(expected.sum(), pairs / 2, abs_tol=1e-9)
    assert squared >= 0.0


@settings(max_examples=50, deadline=None)
@given(entries)
def test_unplaced_contest_has_null_actual_scores(rows):
    strength = np.array([r[0] for r in rows])
    competitor = np.array([r[1] for r in rows])
    position = np.full(len(rows), np.nan)
    actual, expected, opponents, squared = contest_scores(strength, competitor, position, 400.0)
    assert np.isnan(actual).all()
    assert squared == 0.0


def test_pair_expectations_are_complementary(spark, sf_mid):
    pairs = jobs.pair_expectations(spark, sf_mid)
    mirror = pairs.select(
        "league_id", "contest_id",
        F.col("opponent_id").alias("competitor_id"), F.col("opponent_team_id").alias("team_id"),
        F.col("opponent_position").alias("position"), F.col("competitor_id").alias("opponent_id"),
        F.col("team_id").alias("opponent_team_id"), F.col("position").alias("opponent_position"),
        F.col("expected").alias("mirrored"),
    )
    keys = ["league_id", "contest_id", "competitor_id", "team_id", "position", "opponent_id", "opponent_team_id", "opponent_position"]
    on = [pairs[k].eqNullSafe(mirror[k]) for k in keys]
    joined = pairs.join(mirror, on)
    assert joined.count() == pairs.count()
    assert joined.where(F.abs(F.col("expected") + F.col("mirrored") - 1.0) > 1e-9).count() == 0


def test_every_contest_balances(spark, sf_mid):
    checks = jobs.contest_balance_check(spark, sf_mid)
    assert checks.count() > 0
    assert checks.where(~F.col("balanced")).count() == 0


def _ledger_rows(df):
    return {
        (r["kind"], r["league_id"], r["entity_id"], r["contest_id"]): (r["change"], r["rating"], r["actual"], r["expected"])
        for r in df.collect()
    }


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def test_leagues_do_not_affect_each_other(spark, sf_small):
    t = load_tables(spark, sf_small)
    full = _ledger_rows(rating_replay(spark, t))
    league = max({k[1] for k in full})
    alone = _ledger_rows(rating_replay(spark, t.replace(contests=t.contests.where(F.col("league_id") == league))))
    expect = {k: v for k, v in full.items() if k[1] == league}
    assert set(alone) == set(expect)
    assert all(all(_same(x, y) for x, y in zip(alone[k], expect[k])) for k in expect)


def test_input_order_and_partitioning_do_not_matter(spark, sf_small):
    t = load_tables(spark, sf_small)
    base = _ledger_rows(commit_ledgers(spark, rating_replay(spark, t)))
    shuffled = t.replace(results=t.results.repartition(13).orderBy(F.rand(7)))
    other = _ledger_rows(commit_ledgers(spark, rating_replay(spark, shuffled)))
    assert set(base) == set(other)
    assert all(all(_same(x, y) for x, y in zip(base[k], other[k])) for k in base)
