"""Typing slips and shared baskets against comparisons of all pairs, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from refinery.operators.baskets import bought_together
from refinery.operators.similar_names import likely_slips


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_slips_equal_a_comparison_of_all_names(spark):
    r = random.Random(5)
    names = {"".join(r.choices("ab é😀", k=r.randint(1, 6))): r.randint(1, 4) for _ in range(300)} | {"x" * 3000: 5, "x" * 3001: 2}
    expected = set()
    for name, lines in names.items():
        found = [(-n, other) for other, n in names.items() if n > lines and one_edit(name, other)]
        if found:
            expected.add((name, lines, min(found)[1], -min(found)[0], len(found)))
    df = spark.createDataFrame(list(names.items()), "name string, lines long")
    assert {tuple(x) for x in likely_slips(df).collect()} == expected and len(expected) > 50
    assert likely_slips(df.limit(0)).count() == 0


def test_pairs_equal_those_of_each_basket_for_every_block_size(spark):
    r = random.Random(6)
    baskets = {(f"c{i}", i % 3): {r.randrange(30) for _ in range(r.choice([1, 2, 5, 25]))} for i in range(60)}
    rows = [(*k, p) for k, items in baskets.items() for p in items] * 2 + [("c1", None, 3), ("c1", 1, None)]
    df = spark.createDataFrame(rows, "name string, store long, product long")
    both = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    each = Counter(p for items in baskets.values() for p in items)
    expected = {(a, b, n, each[a], each[b], round(n * len(baskets) / (each[a] * each[b]), 9)) for (a, b), n in both.items()}
    for block in (4, 512):
        found = bought_together(df, ["name", "store"], "product", block).collect()
        assert {(*x[:5], round(x["lift"], 9)) for x in found} == expected and len(found) == len(expected)


def test_a_large_basket_is_paired_up_in_many_groups(spark):
    items = spark.range(3000).selectExpr("'wholesale' name", "id product")
    assert bought_together(items, ["name"], "product").count() == 3000 * 2999 // 2
