"""The tree of conversation beginnings against one built from every prefix, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from refinery.llm.conversation_tree import conversation_paths, member_digests, prefix_tree

TURNS = "conv_id long, turn int, role string, text string"


def every_prefix(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The same rows by brute force: conversations under each of their prefixes."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        held, below = members[prefix], children[prefix]
        leaves[prefix] = sum(leaves[x] for x in below) or 1
        saved[prefix] = sum(saved[x] for x in below) + ((len(held) - 1) * len(prefix[-1][1]) if prefix else 0)
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = sorted(c for c in held if len(convs[c]) == len(prefix))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        rows.add((min(held), len(prefix), parent, len(held), len(below), leaves[prefix], saved[prefix], digest))
    return rows


def tree(df, block: int) -> set[tuple]:
    paths = conversation_paths(df).persist()
    found = prefix_tree(paths, block=block).join(member_digests(paths), "content", "left").collect()
    rows = {(r["conv_id"], r["depth"], r["parent"], r["members"], r["children"], r["leaves"], r["saved"], r["digest"]) for r in found}
    assert len(rows) == len(found)
    return rows


@pytest.mark.parametrize("block", [2, 16, 8192])
def test_equals_brute_force(spark, block):
    r = random.Random(block)
    turn = lambda: (r.choice("ua"), r.choice(["", "é", "yy", "yyy"]))
    convs = {c: [turn() for _ in range(r.choice([1, 1, 2, 3, 5, 40]))] for c in range(150)}
    convs |= {c: convs[7] for c in range(500, 600)}  # a large group of equal conversations
    convs |= {c: convs[3][:1] * (c - 699) for c in range(700, 720)}  # each continues the one before
    rows = [(c, i, *t) for c, turns in convs.items() for i, t in enumerate(turns)]
    r.shuffle(rows)
    assert tree(spark.createDataFrame(rows, TURNS), block) == every_prefix(convs)


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "b"), (2, None, "user", ""), (2, 0, "", "b"), (2, 0, "", "b"), (None, 1, "user", "x")]
    expected = every_prefix({1: [("user", ""), ("", "b")], 2: [("user", ""), ("", "b"), ("", "b")]})
    assert tree(spark.createDataFrame(rows, TURNS), 8192) == expected
    assert tree(spark.createDataFrame([], TURNS), 8192) == set()


def test_conversations_without_turns_end_at_the_top(spark):
    paths = spark.createDataFrame([(5, bytearray()), (4, bytearray())], "conv_id long, path binary")
    (top,) = prefix_tree(paths).collect()
    assert (top["conv_id"], top["depth"], top["parent"], top["members"], top["children"], top["leaves"]) == (4, 0, None, 2, 0, 1)
