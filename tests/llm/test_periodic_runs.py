"""Periodic runs against a search over all periods, on made-up words."""

from __future__ import annotations

import random
import time

import numpy as np

from refinery.llm.periodic_runs import find_runs, periodic_runs


def by_period(words: list) -> list[tuple[int, int, int]]:
    """Runs by brute force: for each period, the longest stretches of words equal to the one a period on."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_equals_brute_force():
    r = random.Random(0)
    for _ in range(1500):
        n = r.choice([11, 12, 13, 24, 60, 90])
        words = [r.randrange(r.choice([1, 2, 3, 6])) for _ in range(n)]
        if r.random() < 0.6:
            start, period = r.randrange(n), r.randint(1, n // 2)
            words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
        assert find_runs(np.array(words)) == by_period(words)


def test_long_texts_take_time_in_proportion():
    texts = [[0] * 100_000, [*range(1000)] * 100, [x for i in range(11_000) for x in (100 + i, *range(8))]]
    started = time.monotonic()
    assert [find_runs(np.array(t)) for t in texts] == [[(0, 100_000, 1)], [(0, 100_000, 1000)], []]
    assert time.monotonic() - started < 60  # comparing all pairs would take hours


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b c"), (5, "x y " * 6 + "z"), (5, "x y " * 6 + "z"), (None, "A a " * 3 + "a a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 runs", "2 collapsed")
    got = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect())
    loop = (5, [(0, 12, 2)], "x y z")
    assert got == [(0, [], "A a A a A a a a"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a b c"), loop, loop]
    assert periodic_runs(docs.limit(0)).count() == 0
