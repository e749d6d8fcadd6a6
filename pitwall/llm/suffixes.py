"""Suffix arrays by the difference-cover algorithm, in NumPy passes."""

from __future__ import annotations

import numpy as np


def _named(*columns: np.ndarray) -> np.ndarray:
    """The place of each row's combination of values among all combinations, from 1."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        top = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // top:
            key = np.unique(key, return_inverse=True)[1]
        key = key * top + column
    return np.unique(key, return_inverse=True)[1] + 1


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of each suffix of ``text`` (integers from 1) in sorted order.

    Suffixes that start at two of every three positions are sorted first: by the
    names of their triples, recursing while names repeat. The rest is then sorted
    by one symbol and the rank that follows, and merged in.
    """
    n = len(text)
    if n < 3:
        return np.argsort(np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64))
    s = np.r_[text.astype(np.int64), 0, 0, 0]
    ones, twos, zeros = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.r_[ones, twos]
    names = _named(s[sample], s[sample + 1], s[sample + 2])
    order = names if names.max() == len(names) else suffix_ranks(names) + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = order
    width = len(sample) + 2
    # Suffixes at multiples of three, against each other and against either half of the sample.
    one = lambda i: s[i] * width + rank[i + 1]
    pair = np.unique(s[:-1] * (int(s.max()) + 1) + s[1:], return_inverse=True)[1]
    two = lambda i: pair[i] * width + rank[i + 2]
    zeros = zeros[np.argsort(one(zeros), kind="stable")]
    ones_sorted, twos_sorted = ones[np.argsort(rank[ones])], twos[np.argsort(rank[twos])]
    place = np.arange(len(zeros)) + np.searchsorted(one(ones_sorted), one(zeros)) + np.searchsorted(two(twos_sorted), two(zeros))
    free = np.ones(len(sample) + len(zeros), bool)
    free[place] = False
    ranks = np.zeros(n + 1, np.int64)
    ranks[zeros] = place
    ranks[sample[np.argsort(order)]] = np.flatnonzero(free)
    # When n leaves 1 over three, the sample holds the empty suffix; it comes first and is dropped.
    return ranks[:n] - (n % 3 == 1)
