"""The rating recurrence of leagues, folded period by period with NumPy.

Runs inside ``mapInPandas`` on executors: Spark brings the prepared entries and
ledger rows of whole leagues to a task, sorted by period, and this module walks them
in that order. Leagues don't affect each other, so all leagues of a task take a period
together, and their contests of similar size are scored as one array.
A task holds a portion of whole periods and the last rating of each entity,
never a whole league. Head-to-head pairs are never materialized as rows; the
pair matrices live only in NumPy, in blocks of bounded size. Very large
contests are scored without visiting every pair.

Semantics per period (all contests of a period update together):
  prior    rating of the entity's latest earlier ledger row (highest contest_id
           within that period), ``initial`` if none; an unrated row resets to
           ``initial`` (or, with reset_on_gap=False, the last real rating stays)
  s        (1 - w) * competitor prior + w * team prior
  pair     ordered (i, j) of entries with different competitors
  r        1 / 0.5 / 0 as i places better / equal / worse; NULL positions give NULL
  e        1 / (1 + 10 ** ((s_j - s_i) / scale))
  unit     per (contest, competitor, team): actual = sum r, expected = sum e,
           change = k * (actual - expected)
  row      mean over the entity's units in the contest; rating = prior + change
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from pitwall.config import RatingConfig

#: Most pairs of a contest that are scored at once.
BLOCK_PAIRS = 1 << 18
#: Contests with more entries are scored by sums over ranges of strength, not pair by pair.
PAIRWISE_ENTRIES = 1024
#: Points that stand for all entries whose log odds lie within a range of 2. Win probabilities
#: between ranges are then right to about 1e-15.
POINTS = 20
#: Difference in log odds from which on a win probability is 0 or 1 in double precision.
CERTAIN = 40.0
#: Prepared rows that come together before they are folded; a longer period stays whole.
PORTION_ROWS = 200_000

#: Matrix rows for contests of up to so many entries; at most a fifth or so stays empty.
WIDTHS = np.unique(np.ceil(1.2 ** np.arange(40)).clip(2, PAIRWISE_ENTRIES).astype(np.int64))

#: What a row is if not a ledger row: an entry, or an earlier rating.
ENTRY, EARLIER = 2, 3
#: Rows that :func:`fold_batches` takes. ``kind`` is 0 for a competitor's ledger row, 1 for a team's, ENTRY or EARLIER; ``entity`` and
#: ``team`` are 64-bit hashes that tell the competitors and teams of all leagues apart.
FOLD_COLUMNS = ["kind", "league_id", "season", "round", "contest_id", "entity_id", "entity", "team", "position", "rating"]

LEDGER_SCHEMA = (
    "kind string, league_id int, entity_id string, contest_id bigint, season int, round int, "
    "change double, rating double, actual double, expected double"
)


def _period_key(season: pd.Series, round_: pd.Series) -> np.ndarray:
    return season.to_numpy(dtype=np.int64) * 100_000 + round_.to_numpy(dtype=np.int64)


def _place_scores(position: np.ndarray) -> np.ndarray:
    """Score of each entry against all of ``position``, itself included as a tie."""
    places = np.sort(position)
    as_good = np.searchsorted(places, position, "right")
    return len(places) - as_good + 0.5 * (as_good - np.searchsorted(places, position, "left"))


def _win_sums(odds: np.ndarray) -> np.ndarray:
    """Sum of each entry's win probabilities against all of ``odds`` (log odds), itself included as 0.5.

    The win probability is a smooth function of both sides' odds. So the entries of a narrow range
    act, up to rounding, like weights on a few Chebyshev points, and their sums follow from the
    sums at those points. The work grows with the entries, not with their pairs.
    """
    order = np.argsort(odds, kind="stable")
    x = odds[order]
    bins = np.floor((x - x[0]) / 2.0)
    starts = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    nodes = np.cos(np.pi * (np.arange(POINTS)[::-1] + 0.5) / POINTS)
    basis = np.polynomial.chebyshev.chebvander(nodes, POINTS - 1).T * (2.0 / POINTS)
    basis[0] /= 2.0
    points, weights, shares = [], [], []
    for a, b in zip(starts, np.r_[starts[1:], len(x)]):
        if b - a <= POINTS:
            points.append(x[a:b])
            weights.append(np.ones(b - a))
            shares.append(None)
        else:
            middle = x[0] + 2.0 * bins[a] + 1.0
            share = np.polynomial.chebyshev.chebvander(x[a:b] - middle, POINTS - 1) @ basis
            points.append(middle + nodes)
            weights.append(share.sum(axis=0))
            shares.append(share)
    at, weight = np.concatenate(points), np.concatenate(weights)
    below = np.r_[0.0, np.cumsum(weight)]
    sums = np.empty(len(at))
    rows = max(1, BLOCK_PAIRS // len(at))
    for start in range(0, len(at), rows):
        own = at[start : start + rows]
        lo, hi = np.searchsorted(at, [own[0] - CERTAIN, own[-1] + CERTAIN])
        with np.errstate(over="ignore"):
            wins = 1.0 / (1.0 + np.exp(at[None, lo:hi] - own[:, None]))
        sums[start : start + rows] = below[lo] + wins @ weight[lo:hi]
    parts = np.split(sums, np.cumsum([len(p) for p in points])[:-1])
    out = np.empty(len(x))
    out[order] = np.concatenate([part if share is None else share @ part for part, share in zip(parts, shares)])
    return out


def _large_contest_scores(
    strength: np.ndarray, competitor: np.ndarray, position: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`contest_scores` without squared errors: scores against all entries less those of the same competitor."""
    odds = (strength - strength.min()) * (np.log(10.0) / scale)
    _, who, times = np.unique(competitor, return_inverse=True, return_counts=True)
    actual, expected = _place_scores(position) - 0.5, _win_sums(odds) - 0.5
    members, ends = np.argsort(who, kind="stable"), np.cumsum(times)
    for apart in range(1, min(times.max(), POINTS)):  # competitors with a few entries, all at once
        one, other = members[:-apart], members[apart:]
        same = (who[one] == who[other]) & (times[who[one]] <= POINTS)
        one, other = one[same], other[same]
        with np.errstate(over="ignore"):
            win = 1.0 / (1.0 + np.exp(odds[other] - odds[one]))
        score = (position[one] < position[other]) + 0.5 * (position[one] == position[other])
        actual[one] -= score
        expected[one] -= win
        actual[other] -= 1.0 - score
        expected[other] -= 1.0 - win
    for several in np.flatnonzero(times > POINTS):
        own = members[ends[several] - times[several] : ends[several]]
        actual[own] -= _place_scores(position[own]) - 0.5
        expected[own] -= _win_sums(odds[own]) - 0.5
    if np.isnan(position).any():
        actual[:] = np.nan
    return actual, expected, len(strength) - times[who]


def contest_scores(
    strength: np.ndarray,
    competitor: np.ndarray,
    position: np.ndarray,
    scale: float,
    errors: bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Actual score, expected score and opponent count of each entry of one contest.

    ``position`` holds NaN for a NULL place; a contest then has NULL actual
    scores (imputation leaves NULL only when nobody is classified). The last
    value is the summed squared error (r - e)^2 over the contest's scored
    pairs, 0 when no pair has an outcome or ``errors`` is False.
    """
    n = len(strength)
    if n > PAIRWISE_ENTRIES and not errors:
        return *_large_contest_scores(strength, competitor, position, scale), 0.0
    actual = np.zeros(n)
    expected = np.zeros(n)
    opponents = np.zeros(n, dtype=np.int64)
    unplaced = np.isnan(position).any()
    squared = 0.0
    odds = np.power(10.0, (strength - strength.max(initial=-np.inf)) / scale)
    extreme = odds.min(initial=1.0) < 1e-300  # too far apart for a ratio of odds
    rows = max(1, BLOCK_PAIRS // max(n, 1))
    for start in range(0, n, rows):
        own = slice(start, min(n, start + rows))
        other = competitor[own, None] != competitor[None, :]
        if extreme:
            with np.errstate(over="ignore"):
                e = 1.0 / (1.0 + np.power(10.0, (strength[None, :] - strength[own, None]) / scale))
        else:
            e = odds[own, None] / (odds[own, None] + odds[None, :])
        e *= other
        expected[own] = e.sum(axis=1)
        opponents[own] = np.count_nonzero(other, axis=1)
        if unplaced:
            continue
        better = (position[own, None] < position[None, :]) & other
        equal = (position[own, None] == position[None, :]) & other
        actual[own] = np.count_nonzero(better, axis=1) + 0.5 * np.count_nonzero(equal, axis=1)
        if errors:
            squared += float(((better + 0.5 * equal - e) ** 2).sum())
    if unplaced:
        actual[:] = np.nan
    return actual, expected, opponents, squared


class _Ratings:
    """The rating that each entity takes into its next period, found by the entity's number."""

    def __init__(self, initial: float):
        self.initial = initial
        self.ids = np.zeros(0, np.int64)
        self.values = np.zeros(0)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where sorted distinct ``ids`` are in ``values``; new ones start at the initial rating."""
        new = np.setdiff1d(ids, self.ids, assume_unique=True)
        at = np.searchsorted(self.ids, new)
        self.ids, self.values = np.insert(self.ids, at, new), np.insert(self.values, at, self.initial)
        return np.searchsorted(self.ids, ids)

    def carry(self, earlier: pd.DataFrame) -> None:
        """Take over ratings (entity, rating) from before the first period."""
        ids, last = np.unique(earlier["entity"].to_numpy()[::-1], return_index=True)
        values = earlier["rating"].to_numpy(dtype=float)[::-1][last]
        places = self.places(ids)
        self.values[places] = np.where(np.isnan(values), self.initial, values)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal values in sorted columns: each run's start, and the end."""
    n = len(columns[0])
    new = np.zeros(max(n - 1, 0), bool)
    for column in columns:
        new |= column[1:] != column[:-1]
    return np.r_[0, np.flatnonzero(new) + 1, n] if n else np.zeros(1, np.int64)


def _once(*columns: np.ndarray) -> np.ndarray:
    """One place for each distinct combination of values."""
    order = np.lexsort(columns)
    return order[_runs(*(column[order] for column in columns))[:-1]]


class _Entries:
    """The entries of some periods, in an order that lets contests of similar size be scored together.

    Sorted by period, then by the width of the matrix row that a contest needs, then by contest.
    ``actual`` doesn't depend on ratings and is known at once. Contests of width 0 are very
    large or hold a competitor more than once; they are scored one by one.
    """

    def __init__(self, rows: pd.DataFrame, contest: np.ndarray, competitor: np.ndarray, team: np.ndarray):
        period = _period_key(rows["season"], rows["round"])
        position = rows["position"].to_numpy(dtype=float, na_value=np.nan)
        order = np.lexsort((position, team, competitor, contest))
        cuts = _runs(contest[order])
        size = np.diff(cuts)
        of = np.repeat(np.arange(len(size)), size)
        rival = _runs(contest[order], competitor[order])
        times = np.diff(rival)
        opponents = size[of] - np.repeat(times, times)
        alone = np.ones(len(size), bool)
        alone[of[rival[:-1][times > 1]]] = False
        width = np.where(alone & (size <= PAIRWISE_ENTRIES), WIDTHS[np.minimum(np.searchsorted(WIDTHS, size), len(WIDTHS) - 1)], 0)
        again = np.lexsort((width[of], period[order]))
        order, self.opponents, self.width = order[again], opponents[again], width[of][again]
        self.order, self.period = order, period[order]
        self.contest, self.competitor, self.team, self.position = contest[order], competitor[order], team[order], position[order]
        self.contests = _runs(self.contest, self.period)
        size = np.diff(self.contests)
        self.of = np.repeat(np.arange(len(size)), size)
        self.blocks = _runs(self.period, self.width)
        self.units = _runs(self.contest, self.competitor, self.team)
        self.actual = self._actual(size)

    def _actual(self, size: np.ndarray) -> np.ndarray:
        """Entries placed worse, ties counted half; NaN for contests with an unknown place."""
        order = np.lexsort((self.position, self.of))
        ties = _runs(self.of[order], self.position[order])
        many = np.diff(ties)
        better = self.contests[1:][self.of[order]] - np.repeat(ties[1:], many)
        actual = np.empty(len(order))
        actual[order] = better + 0.5 * (np.repeat(many, many) - 1)
        unplaced = np.bincount(self.of, weights=np.isnan(self.position), minlength=len(size)) > 0
        actual[unplaced[self.of]] = np.nan
        return actual

    def score(self, a: int, b: int, strength: np.ndarray, cfg: RatingConfig, errors: bool, squared: np.ndarray) -> np.ndarray:
        """Expected scores of the entries of one block; with ``errors``, ``squared`` gets each contest's squared error."""
        first, last, width = self.of[a], self.of[b - 1] + 1, self.width[a]
        distance = (strength - cfg.initial) / cfg.scale
        expected = np.empty(b - a)
        if width == 0 or np.abs(distance).max() > 150:  # or too far apart for a ratio of odds
            for c in range(first, last):
                lo, hi = self.contests[c], self.contests[c + 1]
                own = slice(lo - a, hi - a)
                self.actual[lo:hi], expected[own], _, squared[c] = contest_scores(
                    strength[own], self.competitor[lo:hi], self.position[lo:hi], cfg.scale, errors=errors
                )
            return expected
        odds = np.power(10.0, distance)
        step = max(1, BLOCK_PAIRS // (width * width))
        for c in range(first, last, step):
            end = min(c + step, last)
            lo, hi = self.contests[c], self.contests[end]
            cell = (self.of[lo:hi] - c) * width + np.arange(lo, hi) - self.contests[self.of[lo:hi]]
            # Nobody wins against the infinite odds of an empty cell.
            table = np.full((end - c) * width, np.inf)
            table[cell] = odds[lo - a : hi - a]
            table = table.reshape(-1, width)
            with np.errstate(invalid="ignore"):
                wins = table[:, :, None] / (table[:, :, None] + table[:, None, :])
            expected[lo - a : hi - a] = wins.sum(axis=2).ravel()[cell] - 0.5
            if errors:
                place = np.full((end - c) * width, np.nan)
                place[cell] = self.position[lo:hi]
                place = place.reshape(-1, width)
                wins -= place[:, :, None] < place[:, None, :]
                wins -= 0.5 * (place[:, :, None] == place[:, None, :])
                lost = (wins * wins).sum(axis=2).ravel()[cell]
                squared[c:end] = np.bincount(self.of[lo:hi] - c, weights=lost, minlength=end - c)
        return expected


def fold_periods(rows: pd.DataFrame, ratings: _Ratings, cfg: RatingConfig, score_only: bool = False) -> pd.DataFrame:
    """Finished ledger rows of some whole periods, for all leagues in ``rows`` side by side.

    ``rows`` has ``FOLD_COLUMNS`` and, to rate with several step sizes, ``k``; repeated ones count once. ``ratings`` holds
    each entity's rating before these periods and is brought up to date for the periods after
    them. With ``score_only`` the result has instead rows (league_id, pairs, sse): the number of
    head-to-head pairs with an outcome and the summed squared error (r - e)^2 of their
    pre-contest win probabilities.
    """
    by_k = ["k"] if "k" in rows else []
    is_entry = rows["kind"].to_numpy() == ENTRY
    entries, ledger = rows[is_entry], rows[~is_entry]
    n, m = len(ledger), len(entries)
    ids = np.concatenate([ledger["entity"].to_numpy(), entries["entity"].to_numpy(), entries["team"].to_numpy()])
    ids, slot = np.unique(ids, return_inverse=True)
    _, contest = np.unique(np.concatenate([ledger["contest_id"].to_numpy(), entries["contest_id"].to_numpy()]), return_inverse=True)
    place = entries["position"].to_numpy(dtype=float, na_value=np.nan)
    once = _once(contest[:n], slot[:n])
    played = _once(contest[n:], slot[n : n + m], slot[n + m :], np.where(np.isnan(place), -1.0, place))
    competitor, team, entry_contest = slot[n : n + m][played], slot[n + m :][played], contest[n:][played]
    ledger, row_slot, row_contest = ledger.iloc[once], slot[:n][once], contest[:n][once]
    entries = entries.iloc[played]
    n, m = len(ledger), len(entries)
    order = np.lexsort((ledger["contest_id"].to_numpy(), _period_key(ledger["season"], ledger["round"])))
    ledger = ledger.iloc[order]
    period = _period_key(ledger["season"], ledger["round"])
    entity = row_slot[order]
    row_key = row_contest[order] * len(ids) + entity
    pool = entry_contest
    if by_k:  # one contest for each step size
        steps, step = np.unique(entries["k"].to_numpy(), return_inverse=True)
        pool = pool * len(steps) + step
    e = _Entries(entries, pool, competitor, team)

    # Scoring unit: (contest, competitor, team). A competitor placed twice for
    # one team sums the pairs of both places into one unit.
    first = e.units[:-1]
    by_key = np.argsort(row_key)
    wanted = entry_contest[e.order][first] * len(ids)
    wanted = np.stack([wanted + e.competitor[first], wanted + e.team[first]], axis=1)
    found = np.searchsorted(row_key[by_key], wanted)
    if len(first) and (found.max() >= n or (row_key[by_key[found]] != wanted).any()):
        raise ValueError("every rateable entry needs its competitor and team ledger rows")
    paired = np.flatnonzero(np.add.reduceat(e.opponents, first) > 0) if len(first) else first
    link_unit, link_row = np.repeat(paired, 2), by_key[found[paired]].ravel()
    count = np.bincount(link_row, minlength=n).astype(float)
    k = entries["k"].to_numpy()[e.order][first] if by_k else np.full(len(first), cfg.k)

    # Within a period the row with the highest contest_id carries the rating on.
    _, closing = np.unique((np.cumsum(np.r_[False, period[1:] != period[:-1]]) * len(ids) + entity)[::-1], return_index=True)
    closing = np.sort(n - 1 - closing)
    row_cuts = _runs(period)
    periods = period[row_cuts[:-1]]
    entry_cuts = np.r_[np.searchsorted(e.period, periods), m]
    unit_cuts = np.searchsorted(first, entry_cuts)
    link_cuts = np.searchsorted(link_unit, unit_cuts)
    block_cuts = np.searchsorted(e.blocks[:-1], entry_cuts)
    closing_cuts = np.searchsorted(closing, row_cuts)

    places = ratings.places(ids)
    now = ratings.values[places]
    w = cfg.team_weight
    expected, unit_change = np.empty(m), np.empty(len(first))
    change, rating = np.full(n, np.nan), np.full(n, np.nan)
    squared = np.zeros(len(e.contests) - 1)
    for p in range(len(periods)):
        lo, hi = row_cuts[p], row_cuts[p + 1]
        a, b = entry_cuts[p], entry_cuts[p + 1]
        if b > a:
            strength = (1.0 - w) * now[e.competitor[a:b]] + w * now[e.team[a:b]]
            for block in range(block_cuts[p], block_cuts[p + 1]):
                c, d = e.blocks[block], e.blocks[block + 1]
                expected[c:d] = e.score(c, d, strength[c - a : d - a], cfg, score_only, squared)
            u, v = unit_cuts[p], unit_cuts[p + 1]
            cuts = first[u:v] - a
            unit_change[u:v] = k[u:v] * (np.add.reduceat(e.actual[a:b], cuts) - np.add.reduceat(expected[a:b], cuts))
            links = slice(link_cuts[p], link_cuts[p + 1])
            total = np.bincount(link_row[links] - lo, weights=unit_change[link_unit[links]], minlength=hi - lo)
            with np.errstate(invalid="ignore"):
                change[lo:hi] = total / count[lo:hi]
            rating[lo:hi] = now[entity[lo:hi]] + change[lo:hi]
            if cfg.quantize:
                rating[lo:hi] = np.rint(rating[lo:hi])
        last = closing[closing_cuts[p] : closing_cuts[p + 1]]
        carried = rating[last]
        unrated = np.isnan(carried)
        if cfg.reset_on_gap:
            now[entity[last]] = np.where(unrated, cfg.initial, carried)
        else:
            now[entity[last[~unrated]]] = carried[~unrated]
    ratings.values[places] = now

    if score_only:
        scored = ~np.isnan(e.actual)
        at = e.contests[:-1]
        pairs = np.bincount(e.of, weights=np.where(scored, e.opponents, 0), minlength=len(at)).astype(np.int64)
        out = entries.iloc[e.order[at]][[*by_k, "league_id"]]
        out = out.assign(pairs=pairs, sse=np.where(scored[at], squared, 0.0))
        return out.groupby([*by_k, "league_id"], as_index=False).sum()

    def means(score: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(score, first) if len(first) else score
        with np.errstate(invalid="ignore"):
            return np.bincount(link_row, weights=total[link_unit], minlength=n) / count

    measures = {"change": change, "rating": rating, "actual": means(e.actual), "expected": means(expected)}
    if cfg.quantize:
        measures = {name: np.rint(values) for name, values in measures.items()}
    return ledger[[*by_k, "kind", "league_id", "entity_id", "contest_id", "season", "round"]].assign(**measures)


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str], size: int = PORTION_ROWS) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``columns`` as frames of about ``size`` rows that no group of equal values is cut by."""
    held, count, limit = [], 0, size
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count < limit:
            continue
        rows = pd.concat(held, ignore_index=True)
        values = rows[columns].fillna(-1).to_numpy()
        earlier = np.flatnonzero((values != values[-1]).any(axis=1))
        cut = earlier[-1] + 1 if len(earlier) else 0  # the last group may go on in the next batch
        if cut:
            yield rows.iloc[:cut]
        held, count = [rows.iloc[cut:]], len(rows) - cut
        limit = max(size, 2 * count)
    if count:
        yield pd.concat(held, ignore_index=True)


def fold_batches(
    batches: Iterator[pd.DataFrame],
    cfg: RatingConfig,
    score_only: bool = False,
    size: int = PORTION_ROWS,
) -> Iterator[pd.DataFrame]:
    """Fold whole leagues from batches of ``FOLD_COLUMNS`` sorted by period, earlier ratings first."""
    ratings = _Ratings(cfg.initial)
    earlier = []

    def played() -> Iterator[pd.DataFrame]:
        for batch in batches:
            carried = batch["kind"] == EARLIER
            if carried.any():
                earlier.append(batch.loc[carried, ["entity", "rating"]])
                batch = batch[~carried]
            if len(batch):
                yield batch

    for rows in whole_groups(played(), ["season", "round"], size):
        if earlier:
            ratings.carry(pd.concat(earlier))
            earlier.clear()
        yield fold_periods(rows, ratings, cfg, score_only)
