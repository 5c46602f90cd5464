"""Stretches of days without activity against a walk over every day, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from refinery.operators.activity import missing_days


def walk(rows, members):
    """The expected stretches, day by day."""
    days = [d for _, d in rows if d]
    first, last = min(days), max(days)
    for who, since in members:
        start, day = None, max(first, since or first)
        while day <= last + dt.timedelta(1):
            gone = day <= last and (who, day) not in rows
            if gone and start is None:
                start = day
            if not gone and start is not None:
                end = day - dt.timedelta(1)
                yield who, start, end, (end - start).days + 1, end == last
                start = None
            day += dt.timedelta(1)


def test_missing_days_equal_a_walk_over_all_days(spark):
    r = random.Random(3)
    day = lambda n: dt.date(2024, 2, 1) + dt.timedelta(n)
    rows = [(r.choice([1, 2, 3, 4, None, 99]), day(r.randint(5, 60))) for _ in range(150)] + [(None, day(2)), (99, day(64)), (1, None)]
    members = [(1, None), (2, day(20)), (3, day(-9)), (4, day(64)), (5, None), (6, day(65)), (7, day(90))]
    activity = spark.createDataFrame(rows * 2, "who long, day date")
    people = spark.createDataFrame([*members, (None, None)], "who long, since date")
    got = [tuple(x) for x in missing_days(activity, people, "who", "day", "since").collect()]
    expected = sorted(walk(set(rows), members))
    assert sorted(got) == expected and len(expected) > 20
    assert missing_days(activity.limit(0), people, "who", "day", "since").count() == 0
