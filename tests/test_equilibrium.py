"""Career-long ratings against their definition."""

import math

import pytest

from pitwall.config import RatingConfig
from pitwall.operators.equilibrium import equilibrium_ratings, score_contests
from pitwall.operators.prepare import rating_entries
from tests.builders import snapshot

ROUNDS = [
    ["a/X:1", "b/X:2", "c/Y:3", "d/Y:-"],
    ["a/X:2", "b/Y:1", "c/Y:2"],
    ["a/X:1", "a/Y:3", "b/Z:2"],  # one competitor for two teams
    ["b/X:-", "c/Y:-"],  # nobody is placed
    ["e/Z:1", "f/Z:2*"],  # no opponent: the other entry is shared
]


def _gaps(ratings):
    """Rating minus 1000 minus actual minus expected scores, and pairs, from all pairs one by one."""
    gap, pairs = {k: r - 1000 for k, r in ratings.items()}, dict.fromkeys(ratings, 0)
    for tokens in ROUNDS[:3]:
        places = [t.replace("-", "4").split(":") for t in tokens]
        entries = [(*who.split("/"), int(place)) for who, place in places]
        strength = lambda e: (ratings["competitor", e[0]] + ratings["team", e[1]]) / 2
        for i in entries:
            for j in entries:
                if i[0] == j[0]:
                    continue
                outcome = 1 if i[2] < j[2] else 0.5 if i[2] == j[2] else 0
                for key in (("competitor", i[0]), ("team", i[1])):
                    gap[key] -= outcome - 1 / (1 + 10 ** ((strength(j) - strength(i)) / 400))
                    pairs[key] += 1
    return gap, pairs


@pytest.mark.parametrize("rows_in_a_task", [5_000_000, 0])
def test_every_rating_is_in_equilibrium(spark, rows_in_a_task):
    cfg = RatingConfig(max_fold_rows=rows_in_a_task)
    rows = equilibrium_ratings(spark, rating_entries(snapshot(spark, ROUNDS)), cfg).collect()
    ratings = {(r.kind, r.entity_id): r.rating for r in rows}
    assert set(ratings) == {*(("competitor", c) for c in "abcd"), *(("team", t) for t in "XYZ")}
    gap, pairs = _gaps(ratings)
    assert max(map(abs, gap.values())) < 0.01
    assert {(r.kind, r.entity_id): r.pairs for r in rows} == pairs
    for kind, n in (("competitor", 4), ("team", 3)):
        assert math.isclose(sum(r for (k, _), r in ratings.items() if k == kind) / n, 1000, abs_tol=0.01)


def test_contests_are_scored_many_at_once(spark, capsys):
    scored = score_contests(rating_entries(snapshot(spark, ROUNDS)))
    scored.explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
    assert {(r.contest_id, r.competitor_id, r.team_id): (r.actual, r.pairs) for r in scored.where("contest_id = 1003").collect()} == {
        (1003, "a", "X"): (1.0, 1), (1003, "a", "Y"): (0.0, 1), (1003, "b", "Z"): (1.0, 2)
    }
