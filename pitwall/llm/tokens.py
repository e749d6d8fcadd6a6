"""Vectorised tokenising of Arrow text columns: words, word hashes and word shingles.

Texts are handled as UTF-8 bytes. A word's 64-bit hash is a polynomial over its
bytes, taken from running sums so that a whole slice of documents is hashed in a
few NumPy passes, and then scrambled. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3]

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end only at ASCII white space.
SPACED = ~_SPACE
#: Bytes of words made of ASCII letters and digits and of any non-ASCII character.
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def running_hash(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any ranges (starts, ends) of ``values``; equal ranges have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(values)), out=sums[1:])
    return lambda start, end: (sums[end] - sums[start]) * _power(_INVERSE, len(values) + 1)[start]


class Texts(NamedTuple):
    """Consecutive documents: rows first..last of a batch, their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: document (within the slice), byte range and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array) -> Iterator[Texts]:
    """Cut a text column into runs of whole documents of about ``SLICE_BYTES`` each."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(texts: Texts, word_bytes: np.ndarray = SPACED) -> Words:
    """Words of each document with A-Z lower-cased; none crosses a document's end."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[offsets < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, mix(running_hash(_LOWER[data])(start, end)))


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every run of ``size`` words; a shorter document gives one run of all its words."""
    doc, hashes = found.doc, found.hash
    n = len(doc)
    if not n:
        return doc, hashes
    at = np.arange(n)
    full = at[: n - size + 1][doc[: n - size + 1] == doc[size - 1 :]] if n >= size else at[:0]
    total = np.zeros(len(full), np.uint64)
    for k in range(size):
        total += hashes[full + k] * np.uint64(_STEPS[k % len(_STEPS)] + 2 * k)
    heads = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    counts = np.diff(np.r_[heads, n])
    heads, counts = heads[counts < size], counts[counts < size]
    short = mix(counts.astype(np.uint64))
    for k in range(size - 1):
        has = counts > k
        short[has] += hashes[heads[has] + k] * np.uint64(_STEPS[k % len(_STEPS)] + 2 * k)
    docs, values = np.r_[doc[full], doc[heads]], mix(np.r_[total, short])
    order = np.argsort(docs, kind="stable")
    return docs[order], values[order]
