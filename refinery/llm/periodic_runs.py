"""Runs of words that repeat with a period, as when a generator loops: found in whole texts.

Words that lie a period apart are equal throughout a run, and no neighbouring word continues it. So
the part up to its last period and the part from its second one on are a maximal pair: two equal
stretches that neither a common word before them nor one after them extends. All such pairs come from
the tree of LCP intervals over the text's sorted suffixes. It is walked from the longest common
beginnings to the shortest, with the positions below each interval in lists by the word before them:
positions from two children, and from lists of different words, make a maximal pair. Those whose
distance is no more than their length, and only those, are runs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The least number of words in a run; it also holds its period at least twice.
LEAST_WORDS = 12
#: The equal stretches of a run have half its words at least.
_LEAST_SHARED = LEAST_WORDS // 2


def _sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a text in order, and how many words each shares with the one before."""
    n, width, ranks = len(ids), 1, [np.append(ids.astype(np.int32) + 1, np.int32(0))]
    while (top := ranks[-1].max()) < n:
        follower = np.zeros(n, np.int64)
        follower[: max(n - width, 0)] = ranks[-1][width:n]
        _, rank = np.unique(ranks[-1][:n].astype(np.int64) * (top + 1) + follower, return_inverse=True)
        ranks.append(np.append(rank.astype(np.int32) + 1, np.int32(0)))
        width *= 2
    order = np.argsort(ranks[-1][:n])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for rank in reversed(ranks):
        equal = (rank[a] == rank[b]) & (a < n) & (b < n)
        for x in (a, b, shared):
            x[equal] += width
        np.minimum(a, n, out=a)
        np.minimum(b, n, out=b)
        width //= 2
    return order, np.append(0, shared)


class _Positions:
    """Positions below an interval: all in order, and in lists by the word before them."""

    __slots__ = ("all", "by_word")

    def __init__(self, at: int, word: int) -> None:
        self.all, self.by_word = [at], {word: [at]}


def _join(a: _Positions, b: _Positions, shared: int, before: list[int], found: dict[tuple[int, int], int]) -> _Positions:
    """Put the positions of two children together, and note the runs that pairs between them make."""
    if len(a.all) < len(b.all):
        a, b = b, a
    for word, places in b.by_word.items():
        if len(a.by_word) > (word in a.by_word):
            for x in places:
                low, high = bisect_left(a.all, x - shared), bisect_right(a.all, x + shared)
                if high - low <= len(a.by_word):
                    near = [y for y in a.all[low:high] if before[y] != word]
                else:
                    near = [y for w, ys in a.by_word.items() if w != word for y in ys[bisect_left(ys, x - shared) : bisect_right(ys, x + shared)]]
                for y in near:
                    period, start = abs(x - y), min(x, y)
                    if period + shared >= LEAST_WORDS:
                        run = start, period + shared
                        found[run] = min(period, found.get(run, period))
    for word, places in b.by_word.items():
        if (own := a.by_word.get(word)) is None:
            a.by_word[word] = places
        else:
            for x in places:
                insort(own, x)
    for x in b.all:
        insort(a.all, x)
    return a


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs in a text of words numbered from 0, in order of start, then period.

    Memory: 4 bytes a word for each doubling up to the longest repeated stretch, and the positions.
    """
    n = len(ids)
    if n < LEAST_WORDS:
        return []
    weights = (np.arange(_LEAST_SHARED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    scrambled = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    scrambled ^= scrambled >> np.uint64(31)
    stretches = sum(scrambled[k : n - _LEAST_SHARED + 1 + k] * w for k, w in enumerate(weights))
    if len(np.unique(stretches)) == len(stretches):
        return []  # no stretch of that many words occurs twice
    order, shared = _sorted_suffixes(ids)
    before, found = [-1, *ids[:-1].tolist()], {}
    open_intervals: list[tuple[int, _Positions]] = []
    current = None
    for at, common in zip(order.tolist(), shared.tolist(), strict=True):
        while open_intervals and open_intervals[-1][0] > common:
            length, below = open_intervals.pop()
            current = _join(below, current, length, before, found)
        if common < _LEAST_SHARED:
            open_intervals.clear()
        elif open_intervals and open_intervals[-1][0] == common:
            length, below = open_intervals.pop()
            open_intervals.append((length, _join(below, current, length, before, found)))
        else:
            open_intervals.append((common, current))
        current = _Positions(at, before[at])
    for length, below in reversed(open_intervals):
        current = _join(below, current, length, before, found)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _described(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode("utf-8", "replace").split()
    known: dict[bytes, int] = {}
    runs = find_runs(np.array([known.setdefault(w, len(known)) for w in words], np.int64))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def periodic_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `runs` and `collapsed` for every row.

    runs: array of (start, length, period) in words, by start, then period. collapsed: the words
    joined by single blanks, of each run only the first period. Words are anything between ASCII
    white space; a null text has none. Repeated rows stay, other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [_described(t.as_py()) for t in part.column(1)]
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs, _ in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, kind), pa.array([c for _, c in found], pa.string())], names=[key, "runs", "collapsed"])

    result = f"`{key}` {df.schema[key].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return df.select(key, text).mapInArrow(run, result)
