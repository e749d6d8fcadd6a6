import math

import numpy as np
import pandas as pd
import pytest

from pitwall.config import RatingConfig
from pitwall.operators import replay as replay_module
from pitwall.operators.fold import ENTRY, FOLD_COLUMNS, contest_scores, fold_batches
from pitwall.operators.replay import (
    rating_replay,
    replay_by_league,
    replay_inputs,
    replay_period_loop,
)
from pitwall.sources.tables import load_tables
from tests.brute import brute_replay
from tests.builders import ledger_dict, snapshot

TOL = 1e-6


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=TOL)


def replay(spark, t, cfg=RatingConfig()):
    return ledger_dict(rating_replay(spark, t, cfg))


def test_two_rounds_with_teammates_and_non_finishers(spark):
    t = snapshot(spark, [["a/X:1", "b/X:2", "c/Y:-", "d/Y:-"], ["d/Y:1", "c/Y:2", "b/X:3", "a/X:4"]])
    got = replay(spark, t)
    expect = {
        ("competitor", "a", 1): (1.5, 1001.5, 3, 1.5),
        ("competitor", "b", 1): (0.5, 1000.5, 2, 1.5),
        ("competitor", "c", 1): (-1, 999, 0.5, 1.5),
        ("competitor", "d", 1): (-1, 999, 0.5, 1.5),
        ("team", "X", 1): (1, 1001, 2.5, 1.5),
        ("team", "Y", 1): (-1, 999, 0.5, 1.5),
        ("competitor", "a", 2): (-1.507195, 999.992805, 0, 1.507195),
        ("competitor", "b", 2): (-0.504317, 999.995683, 1, 1.504317),
        ("competitor", "c", 2): (0.505756, 999.505756, 2, 1.494244),
        ("competitor", "d", 2): (1.505756, 1000.505756, 3, 1.494244),
        ("team", "X", 2): (-1.005756, 999.994244, 0.5, 1.505756),
        ("team", "Y", 2): (1.005756, 1000.005756, 2.5, 1.494244),
    }
    assert set(got) == set(expect)
    for key, values in expect.items():
        assert all(close(g, e) for g, e in zip(got[key], values)), (key, got[key])


def test_quantized_mode_rounds_half_to_even(spark):
    t = snapshot(spark, [["a/X:1", "b/X:2", "c/Y:-", "d/Y:-"]])
    got = replay(spark, t, RatingConfig(quantize=True))
    ratings = {k[1]: v[1] for k, v in got.items()}
    assert ratings == {"a": 1002, "b": 1000, "c": 999, "d": 999, "X": 1001, "Y": 999}


def test_prose_example_fifth_of_twelve(spark):
    field = [f"c{i}/T{i}:{i}" for i in range(1, 13)]
    got = replay(spark, snapshot(spark, [field]))
    change, rating, actual, expected = got[("competitor", "c5", 1)]
    assert (actual, expected, rating) == (7, 5.5, 1001.5)


def test_unrated_row_resets_and_carry_mode_keeps(spark):
    rounds = [["a/X:1", "b/Y:2"], ["a/X:3*", "b/Y:1", "c/Z:2"], ["a/X:1", "d/W:2"]]
    got = replay(spark, snapshot(spark, rounds))
    assert [got[("competitor", "a", r)][1] for r in (1, 2, 3)] == [1000.5, None, 1000.5]
    carry = replay(spark, snapshot(spark, rounds), RatingConfig(reset_on_gap=False))
    assert close(carry[("competitor", "a", 3)][1], 1000.999280)


def test_absence_carries_rating(spark):
    rounds = [["a/X:1", "b/Y:2"], ["b/Y:1", "c/Z:2"], ["a/X:1", "d/W:2"]]
    got = replay(spark, snapshot(spark, rounds))
    assert ("competitor", "a", 2) not in got
    assert close(got[("competitor", "a", 3)][1], 1000.999280)


def test_edge_cases(spark):
    alone = replay(spark, snapshot(spark, [["a/X:1"]]))
    assert alone[("competitor", "a", 1)] == (None, None, None, None)

    null_flag = replay(spark, snapshot(spark, [["a/X:1", "b/Y:2", "c/Z:3"]], shared_null={(1, "c")}))
    assert null_flag[("competitor", "a", 1)][1] == 1000.5
    assert null_flag[("competitor", "b", 1)][1] == 999.5
    assert null_flag[("competitor", "c", 1)][1] is None

    nobody = replay(spark, snapshot(spark, [["a/X:-", "b/Y:-"]]))
    assert nobody[("competitor", "a", 1)] == (None, None, None, 0.5)

    shared_finisher = replay(spark, snapshot(spark, [["a/X:-", "b/Y:-", "c/Z:1*"]]))
    assert shared_finisher[("competitor", "a", 1)][1] == 1000
    assert shared_finisher[("competitor", "c", 1)][1] is None

    dup = replay(spark, snapshot(spark, [["a/X:1", "a/X:1", "b/Y:2"]]))
    assert dup[("competitor", "a", 1)][1] == 1000.5 and dup[("competitor", "b", 1)][1] == 999.5

    two_pos = replay(spark, snapshot(spark, [["a/X:1", "b/Y:2", "a/X:3"]]))
    assert two_pos[("competitor", "a", 1)][1:] == (1000, 1, 1)
    assert two_pos[("competitor", "b", 1)][1:] == (1000, 1, 1)

    two_teams = replay(spark, snapshot(spark, [["a/X:1", "b/Z:2", "a/Y:3"]]))
    assert {k[1]: v[1] for k, v in two_teams.items()} == {
        "a": 1000, "b": 1000, "X": 1000.5, "Y": 999.5, "Z": 1000}

    uneven = replay(spark, snapshot(spark, [["a/X:1", "b/X:2", "c/Y:3"]]))
    assert {k[1]: v[0] for k, v in uneven.items()} == {"a": 1, "b": 0, "c": -1, "X": 0.5, "Y": -1}


def _compare_to_brute(spark, t, got_df, **cfg):
    pdfs = {name: getattr(t, name).toPandas() for name in ("results", "contests", "competitors", "teams")}
    expect = brute_replay(pdfs["results"], pdfs["contests"], pdfs["competitors"], pdfs["teams"], **cfg)
    got = {
        (r["kind"], r["league_id"], r["entity_id"], r["contest_id"]):
            (r["season"], r["round"], r["change"], r["rating"], r["actual"], r["expected"])
        for r in got_df.collect()
    }
    assert set(got) == set(expect)
    bad = [k for k in expect if not all(close(a, b) for a, b in zip(got[k][2:], expect[k][2:]))]
    assert not bad, bad[:5]
    assert all(got[k][:2] == expect[k][:2] for k in expect)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_fold_matches_brute_force(spark, request, folder):
    t = load_tables(spark, request.getfixturevalue(folder))
    _compare_to_brute(spark, t, rating_replay(spark, t))


@pytest.mark.parametrize("cfg", [dict(quantize=True), dict(reset_on_gap=False), dict(k=4.0)])
def test_modes_match_brute_force(spark, sf_small, cfg):
    t = load_tables(spark, sf_small)
    _compare_to_brute(spark, t, rating_replay(spark, t, RatingConfig(**cfg)), **cfg)


def test_period_loop_equals_fold(spark, sf_small):
    t = load_tables(spark, sf_small)
    entries, ledger = replay_inputs(t)
    # Three short leagues keep the loop to a few dozen steps.
    leagues = [r["league_id"] for r in ledger.groupBy("league_id").count().orderBy("count").limit(3).collect()]
    sel = entries.where(entries.league_id.isin(leagues)), ledger.where(ledger.league_id.isin(leagues))
    looped = replay_period_loop(spark, *sel)
    folded = replay_by_league(*sel)
    _compare_to_brute(spark, t.replace(results=t.results.where(t.results.league_id.isin(leagues))), looped)
    assert looped.count() == folded.count()


def test_hot_league_goes_through_period_loop(spark):
    rounds = [["a/X:1", "b/X:2", "c/Y:-", "d/Y:-"], ["d/Y:1", "c/Y:2", "b/X:3", "a/X:4"]]
    t = snapshot(spark, rounds)
    forced = replay(spark, t, RatingConfig(max_fold_rows=0))
    plain = replay(spark, t)
    assert set(forced) == set(plain)
    assert all(all(close(a, b) for a, b in zip(forced[k], plain[k])) for k in plain)


@pytest.mark.parametrize("cfg", [dict(quantize=True), dict(reset_on_gap=False)])
def test_period_loop_matches_brute_force_in_other_modes(spark, odd_dir, cfg):
    t = load_tables(spark, odd_dir)
    _, ledger = replay_inputs(t)
    leagues = [r["league_id"] for r in ledger.groupBy("league_id").count().orderBy("count", "league_id").limit(2).collect()]
    keep = t.contests.league_id.isin(leagues)
    sub = t.replace(contests=t.contests.where(keep))
    looped = rating_replay(spark, sub, RatingConfig(max_fold_rows=-1, **cfg))
    _compare_to_brute(spark, sub, looped, **cfg)


def test_long_league_of_small_periods_is_folded(spark, monkeypatch):
    t = snapshot(spark, [["a/X:1", "b/Y:2"]] * 20)
    monkeypatch.setattr(replay_module, "replay_period_loop", None)
    # Six prepared rows in each period, 120 in the league.
    assert replay(spark, t, RatingConfig(max_fold_rows=6)) == replay(spark, t)


def test_fold_gives_the_same_ratings_in_portions_of_any_size(spark, sf_small, monkeypatch):
    inputs = replay_inputs(load_tables(spark, sf_small))
    key = lambda r: (r["kind"], r["league_id"], r["entity_id"], r["contest_id"])
    whole = {key(r): r for r in replay_by_league(*inputs).collect()}
    monkeypatch.setattr(replay_module, "fold_batches", lambda *args: fold_batches(*args, size=7))
    assert {key(r): r for r in replay_by_league(*inputs).collect()} == whole


@pytest.mark.parametrize("spread", [0.0, 80.0, 30_000.0])
def test_very_large_contest_equals_all_pairs(spread):
    random = np.random.default_rng(3)
    strength = 1000.0 + random.normal(0.0, spread, 3000)
    competitor = np.r_[random.integers(0, 4000, 2900), np.full(100, 5000)]
    position = random.integers(1, 900, 3000).astype(float)
    pairs = contest_scores(strength, competitor, position, 400.0)  # squared errors need every pair
    sums = contest_scores(strength, competitor, position, 400.0, errors=False)
    assert (sums[0] == pairs[0]).all() and (sums[2] == pairs[2]).all()
    assert np.abs(sums[1] - pairs[1]).max() < 1e-9
    assert np.isnan(contest_scores(strength, competitor, np.where(position > 1, position, np.nan), 400.0, errors=False)[0]).all()


def test_scoring_a_contest_grows_with_its_entries(monkeypatch):
    seen = []
    exp = np.exp
    monkeypatch.setattr(np, "exp", lambda x: seen.append(np.size(x)) or exp(x))
    monkeypatch.setattr(np, "power", None)  # the sum over all pairs would need it
    strength = np.random.default_rng(4).normal(1000.0, 100.0, 20_000)
    contest_scores(strength, np.arange(20_000), np.arange(20_000.0), 400.0, errors=False)
    assert sum(seen) < 1_000_000


def test_leagues_of_a_task_take_a_period_together(monkeypatch):
    leagues, periods, drivers = 50, 4, 10
    rows = []
    for season in range(periods):
        for league in range(leagues):
            own = dict(league_id=league, season=season, round=1, contest_id=season * leagues + league)
            team = -1 - league
            for place in range(drivers):
                driver = league * drivers + place
                rows.append(dict(own, kind=0, entity_id=f"d{place}", entity=driver, team=0))
                rows.append(dict(own, kind=ENTRY, entity=driver, team=team, position=place))
            rows.append(dict(own, kind=1, entity_id="t", entity=team, team=0))
    rows = pd.DataFrame(rows).assign(rating=np.nan)[FOLD_COLUMNS]
    calls = []
    power = np.power
    monkeypatch.setattr(np, "power", lambda *args: calls.append(1) or power(*args))
    out = pd.concat(fold_batches(iter([rows]), RatingConfig()))
    assert len(calls) == periods  # not one for each league and period
    assert len(out) == leagues * periods * (drivers + 1)
    best = out[(out["entity_id"] == "d0") & (out["season"] == 0)]
    assert (best["rating"] == 1004.5).all()
