"""Worked cases of the point-in-time leaderboard, rating volatility and id repair.

All ledger and results rows are made up for the tests.
"""

import math

from pitwall.plans.quality import id_repairs, repair_ids
from pitwall.plans.reports import leaderboard_at, rating_volatility
from tests.builders import snapshot

LEDGER = "kind string, league_id int, entity_id string, contest_id long, season int, round int, change double, rating double"


def _ledger(spark, rows):
    return spark.createDataFrame([("competitor", 1, who, season * 10 + r, season, r, change, rating) for who, season, r, change, rating in rows], LEDGER)


def test_leaderboard_after_a_period(spark):
    t = snapshot(spark, [["a/X:1", "b/X:2", "c/Y:-", "d/Y:3"]])
    rows = [
        ("a", 2000, 1, 1.0, 1010.0), ("a", 2000, 2, 1.0, 1020.0), ("a", 2000, 3, 1.0, 900.0),
        ("b", 1999, 9, 1.0, 1020.0000001), ("b", 2001, 1, 1.0, 2000.0),
        ("c", 2000, 2, None, None), ("d", 2000, 1, 1.0, 1020.5), ("unknown", 2000, 1, 1.0, 3000.0),
    ]
    got = {r["entity_id"]: (r["rank"], r["rating"], r["rated"], r["contest_id"]) for r in leaderboard_at(t, _ledger(spark, rows), 2000, 2).collect()}
    assert got == {
        "d": (1, 1020.5, True, 20001), "a": (2, 1020.0, True, 20002),
        "b": (2, 1020.0000001, True, 19999), "c": (4, 1000.0, False, 20002),
    }


def test_volatility_of_a_season(spark):
    rows = [("a", 2000, 1, 3.0, 0.0), ("a", 2000, 2, -5.0, 0.0), ("a", 2001, 1, 9.0, 0.0), ("c", 2000, 1, None, None)]
    rows += [(who, 2000, r, 1.0, 0.0) for who in "bd" for r in (1, 2)]
    got = {(r["entity_id"], r["season"]): tuple(r)[4:] for r in rating_volatility(_ledger(spark, rows)).collect()}
    count, volatility, largest, unstable = got.pop(("a", 2000))
    assert (count, largest, unstable) == (2, 5.0, True) and math.isclose(volatility, math.sqrt(32))
    assert got == {
        ("a", 2001): (1, None, 9.0, False), ("b", 2000): (2, 0.0, 1.0, False),
        ("d", 2000): (2, 0.0, 1.0, False), ("c", 2000): (0, None, None, False),
    }


def test_ids_are_repaired_only_when_one_known_id_is_alike(spark):
    results = spark.createDataFrame(
        [(1, "Ann\u00a0", "x", 1), (1, "Ann\u00a0", "x", 1), (1, "ann", " X", 2), (1, "BOB", "nobody", 3), (2, "ANN", None, 4)],
        "league_id int, competitor_id string, team_id string, position int",
    )
    competitors = spark.createDataFrame([(1, "ann"), (1, "bob"), (1, "Bob")], "league_id int, competitor_id string")
    teams = spark.createDataFrame([(1, "x")], "league_id int, team_id string")
    repairs = id_repairs(results, competitors, teams)
    assert {tuple(r) for r in repairs.collect()} == {
        ("competitor", 1, "Ann\u00a0", 2, 1, "ann"), ("competitor", 1, "BOB", 1, 2, None), ("competitor", 2, "ANN", 1, 0, None),
        ("team", 1, " X", 1, 1, "x"), ("team", 1, "nobody", 1, 0, None),
    }
    repaired = repair_ids(results, repairs)
    assert sorted(map(tuple, repaired.collect()), key=str) == sorted(
        [(1, "ann", "x", 1), (1, "ann", "x", 1), (1, "ann", "x", 2), (1, "BOB", "nobody", 3), (2, "ANN", None, 4)], key=str
    )
    assert id_repairs(repaired, competitors, teams).where("known_id is not null").isEmpty()
