"""A prefix tree over conversations: which ones begin with the same turns, and how much text that shares.

Different conversations are sorted by their turns. Neighbours in that order are linked at the depth up
to which they agree, and the links are followed from the deepest up with union-find: each merge of two
components is a turn after which conversations branch. Blocks of the order are treated apart. What of a
block's tree may reach beyond it lies on its first and last conversation; these nodes, with all that
hangs below them summed up, form the much shorter order of the next level, until one block is left.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from refinery.functions.joins import bounded_broadcast
from refinery.session import fresh_folder

#: Bytes of a turn in a path: 12 of a hash of role and text, and the text's length in code points.
TURN_BYTES = 16
#: Paths, and bytes of them, that a task holds at once; both double with each level.
BLOCK, BLOCK_BYTES = 8192, 1 << 24

_SUMS = ["members", "least", "leaves", "saved", "children"]
_PATHS = "path binary, " + ", ".join(f"{c} long" for c in _SUMS)
_NODES = "content binary, depth long, parent long, parent_content binary"


def conversation_paths(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """`conv` and `path` for each conversation: its turns in order, as TURN_BYTES each.

    Turns are sorted by number, those without one first; turns with one number have an order that
    only their content decides. Null roles and texts count as empty; turns without a conversation are
    left out. Texts are never shuffled.
    """
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    hashed = F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said).cast("binary"))
    size = F.lpad(F.hex(F.length(said).cast("long")), 8, "0")
    turns = F.array_sort(F.collect_list(F.struct(F.col(turn).isNotNull().alias("known"), F.col(turn).alias("turn"), F.concat(F.substring(hashed, 1, 24), size).alias("unit"))))
    return df.filter(F.col(conv).isNotNull()).groupBy(conv).agg(F.unhex(F.array_join(F.transform(turns, lambda t: t["unit"]), "")).alias("path"))


def content_key(path: str = "path") -> Column:
    """What conversations with the same turns have in common, and `prefix_tree` returns as `content`."""
    return F.unhex(F.md5(path))


def _agreement(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        end = middle * TURN_BYTES
        low, high = (middle, high) if a[:end] == b[:end] else (low, middle - 1)
    return low


def _tree(paths: Sequence[bytes], depth: list[int]) -> tuple[list[int], list[int]]:
    """Each node's parent (-1: none) and a path that it lies on.

    Nodes are the sorted, distinct paths, then those where paths branch, whose depths are appended.
    """
    up, on = [-1] * len(paths), list(range(len(paths)))
    shared = [0, *map(_agreement, paths, paths[1:])]
    set_of, top = list(range(len(paths))), list(range(len(paths)))

    def find(i: int) -> int:
        while set_of[i] != i:
            set_of[i] = i = set_of[set_of[i]]
        return i

    for i in sorted(range(1, len(paths)), key=lambda i: -shared[i]):
        left, right = find(i - 1), find(i)
        node = top[left]
        if depth[node] > shared[i]:
            up[node] = node = len(up)
            up.append(-1)
            on.append(i)
            depth.append(shared[i])
        up[top[right]] = node
        set_of[right], top[left] = left, node
    return up, on


def _grow(paths: list[bytes], sums: dict[str, list[int]], last: bool) -> Iterator[pa.RecordBatch]:
    """Nodes that are finished, one row each, and paths that aren't. Input: a block of sorted, distinct paths."""
    depth = [len(p) // TURN_BYTES for p in paths]
    up, on = _tree(paths, depth)
    new = len(up) - len(paths)
    members, leaves, saved, children = (sums[c] + [0] * new for c in ("members", "leaves", "saved", "children"))
    least = sums["least"] + [2**63 - 1] * new
    unfinished = set()
    for node in () if last else (0, len(paths) - 1):
        while node >= 0 and node not in unfinished:
            unfinished.add(node)
            node = up[node]
    starts = np.cumsum([0, *depth[: len(paths)]])
    length = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(paths), ">u4")[3::4], dtype=np.int64)])
    done, above = [], []
    for node in sorted(range(len(up)), key=lambda i: -depth[i]):
        if node in unfinished:
            continue
        parent = up[node]
        leaves[node] += not children[node]
        done.append(node)
        above.append(depth[parent] if parent >= 0 else -1)
        if parent >= 0:
            at = starts[on[node]]
            members[parent] += members[node]
            least[parent] = min(least[parent], least[node])
            leaves[parent] += leaves[node]
            saved[parent] += saved[node] + (members[node] - 1) * int(length[at + depth[node]] - length[at + above[-1]])
            children[parent] += 1
    key = lambda node: hashlib.md5(paths[on[node]][: depth[node] * TURN_BYTES]).digest()
    # A finished node stands for all depths between its parent and itself, which have the same members.
    rows = np.array([depth[i] for i in done], np.int64) - np.array(above, np.int64)
    each = lambda values: np.repeat(np.array(values, np.int64), rows)
    bottom = np.cumsum(rows)
    level = np.arange(len(each(done))) - np.repeat(bottom - rows, rows) + each(above) + 1
    deepest, highest = np.zeros(len(level), bool), np.zeros(len(level), bool)
    deepest[bottom - 1], highest[bottom - rows] = True, True
    at = starts[each([on[i] for i in done])]
    count, first = each([members[i] for i in done]), each([least[i] for i in done])
    below = length[at + each([depth[i] for i in done])] - length[at + np.maximum(level - 1, 0)]
    parent, content, parent_content = first.copy(), np.full(len(level), None, object), np.full(len(level), None, object)
    parent[highest] = [least[up[i]] if up[i] >= 0 else 0 for i in done]
    content[deepest] = [key(i) if i < len(paths) else None for i in done]
    parent_content[highest] = [key(up[i]) if up[i] in unfinished else None for i in done]
    unknown = np.zeros(len(level), bool)
    unknown[highest] = [up[i] < 0 or up[i] in unfinished for i in done]
    columns = {
        "path": pa.nulls(len(level), pa.binary()), "members": count, "least": first, "leaves": each([leaves[i] for i in done]),
        "saved": each([saved[i] for i in done]) + (count - 1) * below, "children": np.where(deepest, each([children[i] for i in done]), 1),
        "content": pa.array(content, pa.binary()), "depth": level, "parent": pa.array(parent, mask=unknown), "parent_content": pa.array(parent_content, pa.binary())}
    yield pa.RecordBatch.from_pydict(columns)
    kept = sorted(unfinished)
    empty = {"content": pa.binary(), "depth": pa.int64(), "parent": pa.int64(), "parent_content": pa.binary()}
    yield pa.RecordBatch.from_pydict({
        "path": pa.array([paths[on[i]][: depth[i] * TURN_BYTES] for i in kept], pa.binary()),
        **{name: pa.array([values[i] for i in kept], pa.int64()) for name, values in zip(_SUMS, (members, least, leaves, saved, children), strict=True)},
        **{name: pa.nulls(len(kept), kind) for name, kind in empty.items()}})


def _blocks(batches: Iterator[pa.RecordBatch], most: int, most_bytes: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Cut a sorted stream of paths into blocks, adding up equal ones; the last level is one block."""
    paths, sums, held = [], {c: [] for c in _SUMS}, 0
    for batch in batches:
        columns = batch.to_pydict()
        for path, *values in zip(columns["path"], *(columns[c] for c in _SUMS), strict=True):
            if paths and paths[-1] == path:
                for name, value in zip(_SUMS, values, strict=True):
                    sums[name][-1] = min(sums[name][-1], value) if name == "least" else sums[name][-1] + value
                continue
            if not last and (len(paths) >= most or held >= most_bytes):
                yield from _grow(paths, sums, False)
                paths, sums, held = [], {c: [] for c in _SUMS}, 0
            paths.append(path)
            held += len(path)
            for name, value in zip(_SUMS, values, strict=True):
                sums[name].append(value)
    if paths:
        yield from _grow(paths, sums, last)


def prefix_tree(paths: DataFrame, conv: str = "conv_id", block: int = BLOCK) -> DataFrame:
    """One row for each different beginning of the conversations of `conversation_paths`, the empty one included.

    `conv`: the least of the conversations that begin so, `depth`: turns, `parent`: `conv` of the
    beginning one turn shorter (null for the empty one), `members`: conversations, `children`: beginnings
    one turn longer, `leaves`: those below, or this one, that go no further, `saved`: code points that
    needn't be stored again if each beginning is kept once, `content`: the `content_key` of
    conversations that end here, if any do. No conversations give no rows. `block`: paths that a task
    holds at once, doubled with each level.
    """
    spark = paths.sparkSession
    zero = F.lit(0).cast("long")
    rest = paths.groupBy("path").agg(F.count(F.lit(1)).alias("members"), F.min(F.col(conv).cast("long")).alias("least"))
    rest = rest.select("path", "members", "least", zero.alias("leaves"), zero.alias("saved"), zero.alias("children"))
    levels, last, linked = [], False, 0
    while not last:
        folder = fresh_folder(spark, "conversation-paths")
        rest.write.parquet(folder)
        rest = spark.read.parquet(folder)
        size = rest.agg(F.count(F.lit(1)).alias("paths"), F.coalesce(F.sum(F.octet_length("path")), F.lit(0)).alias("bytes")).first()
        most, most_bytes = block << len(levels), BLOCK_BYTES << len(levels)
        linked += size["paths"] if levels else 0
        last = size["paths"] <= most and size["bytes"] <= most_bytes
        dealt = rest.coalesce(1) if last else rest.repartitionByRange("path")
        grown = dealt.sortWithinPartitions("path").mapInArrow(functools.partial(_blocks, most=most, most_bytes=most_bytes, last=last), f"{_PATHS}, {_NODES}")
        folder = fresh_folder(spark, "conversation-nodes")
        grown.write.parquet(folder)
        grown = spark.read.parquet(folder)
        levels.append(grown.filter("path is null").drop("path"))
        rest = grown.filter("path is not null").select("path", *_SUMS)
    nodes = functools.reduce(DataFrame.unionByName, levels)
    if len(levels) > 1:
        later = functools.reduce(DataFrame.unionByName, levels[1:]).filter("content is not null")
        known = bounded_broadcast(later.select(F.col("content").alias("parent_content"), F.col("least").alias("found")), known_rows=linked)
        open_ends = nodes.filter("parent_content is not null").join(known, "parent_content", "left").withColumn("parent", F.col("found"))
        nodes = nodes.filter("parent_content is null").unionByName(open_ends.drop("found"))
    return nodes.select(F.col("least").alias(conv), "depth", "parent", "members", "children", "leaves", "saved", "content")


def member_digests(paths: DataFrame, conv: str = "conv_id") -> DataFrame:
    """`content` and `digest`: the SHA-256, in hex, of the ids of all conversations with the same turns, ascending and joined by commas.

    A digest of one long text can't be split, so the ids of equal conversations pass one task, but as a
    stream: no task holds them at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key == current:
                    digest.update(b",%d" % value)
                    continue
                if digest:
                    keys.append(current)
                    digests.append(digest.hexdigest())
                current, digest = key, hashlib.sha256(b"%d" % value)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["content", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=["content", "digest"])

    ids = paths.select(content_key().alias("content"), F.col(conv).cast("long").alias("id"))
    return ids.repartition("content").sortWithinPartitions("content", "id").mapInArrow(run, "content binary, digest string")
