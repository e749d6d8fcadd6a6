"""A slow, literal re-statement of the rating rules, used as a test oracle.

Pure Python over pandas rows: every ordered pair is enumerated and the state
is a dict. It shares no code with the library.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NA


def brute_replay(
    results: pd.DataFrame,
    contests: pd.DataFrame,
    competitors: pd.DataFrame,
    teams: pd.DataFrame,
    k: float = 1.0,
    initial: float = 1000.0,
    scale: float = 400.0,
    reset_on_gap: bool = True,
    quantize: bool = False,
) -> dict:
    """{(kind, league, entity, contest): (season, round, change, rating, actual, expected)}."""
    calendar = {
        int(r.contest_id): (int(r.league_id), int(r.season), int(r.round))
        for r in contests.itertuples()
    }
    known_comp = {(int(r.league_id), r.competitor_id) for r in competitors.itertuples()}
    known_team = {(int(r.league_id), r.team_id) for r in teams.itertuples()}
    top = {}
    for r in results.itertuples():
        if not _isnull(r.position):
            c = int(r.contest_id)
            top[c] = max(top.get(c, r.position), r.position)

    rows = set()
    entries = defaultdict(set)
    for r in results.itertuples():
        c = int(r.contest_id)
        if c not in calendar:
            continue
        league = calendar[c][0]
        rows.add(("competitor", league, r.competitor_id, c))
        rows.add(("team", league, r.team_id, c))
        if _isnull(r.shared) or bool(r.shared):
            continue
        if (league, r.competitor_id) not in known_comp or (league, r.team_id) not in known_team:
            continue
        pos = r.position
        if _isnull(pos):
            pos = top[c] + 1 if c in top else None
        entries[c].add((r.competitor_id, r.team_id, None if pos is None else int(pos)))

    by_period = defaultdict(lambda: defaultdict(list))
    for kind, league, entity, c in rows:
        _, season, rnd = calendar[c]
        by_period[league][(season, rnd)].append((kind, entity, c))

    out = {}
    for league, periods in by_period.items():
        state = {}

        def prior(kind, entity):
            v = state.get((kind, entity))
            return initial if v is None else v

        for period in sorted(periods):
            period_rows = periods[period]
            sums = defaultdict(list)
            for c in {row[2] for row in period_rows}:
                ents = sorted(entries.get(c, ()), key=repr)
                units = defaultdict(lambda: [0.0, 0.0, 0])
                for ci, ti, pi in ents:
                    si = (prior("competitor", ci) + prior("team", ti)) / 2
                    unit = units[(ci, ti)]
                    for cj, tj, pj in ents:
                        if cj == ci:
                            continue
                        unit[2] += 1
                        sj = (prior("competitor", cj) + prior("team", tj)) / 2
                        unit[1] += 1.0 / (1.0 + 10 ** ((sj - si) / scale))
                        if unit[0] is not None:
                            if pi is None or pj is None:
                                unit[0] = None
                            else:
                                unit[0] += 1.0 if pi < pj else 0.5 if pi == pj else 0.0
                for (ci, ti), (actual, expected, n) in units.items():
                    if n == 0:
                        continue
                    change = None if actual is None else k * (actual - expected)
                    sums[("competitor", ci, c)].append((actual, expected, change))
                    sums[("team", ti, c)].append((actual, expected, change))
            finished = {}
            for kind, entity, c in period_rows:
                vals = sums.get((kind, entity, c))
                if not vals:
                    change = rating = actual = expected = None
                else:
                    def mean(i):
                        xs = [v[i] for v in vals]
                        return None if any(x is None for x in xs) else sum(xs) / len(xs)

                    actual, expected, change = mean(0), mean(1), mean(2)
                    rating = None if change is None else prior(kind, entity) + change
                if quantize:
                    change, rating, actual, expected = (
                        None if v is None else float(round(v)) for v in (change, rating, actual, expected)
                    )
                finished[(kind, entity, c)] = rating
                out[(kind, league, entity, c)] = (period[0], period[1], change, rating, actual, expected)
            closing = {}
            for kind, entity, c in period_rows:
                key = (kind, entity)
                if key not in closing or c > closing[key]:
                    closing[key] = c
            for (kind, entity), c in closing.items():
                rating = finished[(kind, entity, c)]
                if rating is None and not reset_on_gap:
                    continue
                state[(kind, entity)] = rating
    return out
