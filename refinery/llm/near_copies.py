"""Exact similarity join of texts on their sets of word n-grams, by prefix trees.

Two texts link when the Jaccard similarity of their sets reaches a threshold; linked texts form
groups. The work grows with the texts, not with the pairs in a group:

1. Equal sets are joined first, and one text stands for them.
2. Every set is sketched by its SKETCH smallest hashes. Similar sets share many of those: with a
   similarity of 0.75, fewer than LEAST_SHARED in less than one of 10**11 pairs.
3. N-grams are ordered globally from rare to frequent. As similar sketches share LEAST_SHARED, they
   share one outside their LEAST_SHARED - 1 most frequent n-grams, so texts meet only under those.
   A passage that many otherwise different texts quote brings none of them together.
4. Under each n-gram all texts are compared with the first one, which joins the large groups.
5. Texts that met others and are still in different groups are looked at with their whole sets. Now
   the bound is exact: they meet only under n-grams outside the most frequent three quarters. Each of
   these n-grams gets a prefix tree of the ordered sets, without those whose parities (a small summary)
   show that they differ too much from all others. It is traversed by each text outside the main group,
   with subtrees left out where what remains of a path can't reach the overlap any more. An n-gram that
   very many texts meet under is split first, by their sizes and by what else they share.

Whatever 4 and 5 propose is compared exactly, on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, functions as F

from refinery.functions.joins import bounded_broadcast
from refinery.llm.shingles import as_longs, mix, shingle_sets
from refinery.operators.graph import link_components
from refinery.session import fresh_folder

WORDS = 5
PERCENT = 75
SKETCH, LEAST_SHARED = 64, 20
#: Texts of one n-gram that a prefix tree holds without being split; more are split up. Then a tree holds about twice as many at most.
TREE_TEXTS = 2048
#: Texts that are split go by their sizes, in so many bands for each factor of e, and by so many shared n-grams at most.
BANDS, MOST_SPLITS = 10, 3


def least_whole(n: Column | int):
    """How many n-grams a set of n shares at least with any similar one."""
    return F.ceil(n * PERCENT / 100).cast("int") if isinstance(n, Column) else -(-n * PERCENT // 100)


def least_shared(n: Column):
    """How many n-grams a text's sketch shares at least with that of any similar text; n: the size of its set."""
    whole = SKETCH * PERCENT // 100  # up to here, similar texts have their whole sets as sketches
    return F.when(n <= whole, least_whole(n)).otherwise(LEAST_SHARED)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            n, low, one, two = [], [], [], []
            for s in shingle_sets(map(lambda x: x.as_py(), part.column(1)), WORDS):
                n.append(len(s))
                low.append(s[:SKETCH].copy())
                one.append(np.int64(s.sum(dtype=np.uint64).view(np.int64)))
                two.append(np.int64(mix(s).sum(dtype=np.uint64).view(np.int64)))
            columns = [part.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), as_longs(low)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "one", "two", "low"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            yield pa.RecordBatch.from_arrays([part.column(0), as_longs(shingle_sets(map(lambda x: x.as_py(), part.column(1)), WORDS))], names=["key", "grams"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = []
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            pairs = zip(*[shingle_sets(map(lambda x: x.as_py(), part.column(c)), WORDS) for c in (2, 3)], strict=True)
            for a, b in pairs:
                both = len(np.intersect1d(a, b, assume_unique=True))
                held.append(both > 0 and 100 * both >= PERCENT * (len(a) + len(b) - both))
        mask = pa.array(held, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(mask), batch.column(1).filter(mask)], names=["a", "b"])


def build_tree(sets: list[np.ndarray]) -> list[tuple[np.ndarray, list[int], int, list[int]]]:
    """A prefix tree of ascending arrays of positive integers, the root first.

    A node has the values that all below it share next, who ends there, the longest way further down,
    and its children.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
    nodes: list[tuple[np.ndarray, list[int], int, list[int]]] = []
    ways = [(order, 0, None)]
    while ways:
        members, at, parent = ways.pop()
        first, last = sets[members[0]], sets[members[-1]]
        short = min(len(first), len(last))
        differ = np.flatnonzero(first[at:short] != last[at:short])
        end = at + int(differ[0]) if len(differ) else short
        if parent is not None:
            nodes[parent][3].append(len(nodes))
        ends = [i for i in members if len(sets[i]) == end]
        nodes.append((first[at:end], ends, max(len(sets[i]) for i in members) - end, []))
        for _, below in groupby((i for i in members if len(sets[i]) > end), key=lambda i: sets[i][end]):
            ways.append((list(below), end, len(nodes) - 1))
    return nodes


def overlapping(tree: list[tuple[np.ndarray, list[int], int, list[int]]], values: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Who in the tree shares at least so many values with an ascending array, and how many."""
    found, ways = [], [(0, 0, 0)]
    while ways:
        node, at, shared = ways.pop()
        path, ends, longest, children = tree[node]
        if shared + min(len(path) + longest, len(values) - at) < least:
            continue
        if len(path):
            places = np.searchsorted(values, path)
            inside = places < len(values)
            shared += int((values[places[inside]] == path[inside]).sum())
            at = int(np.searchsorted(values, path[-1], "right"))
        if shared >= least:
            found += [(who, shared) for who in ends]
        if shared + min(longest, len(values) - at) >= least:
            ways += [(child, at, shared) for child in children]
    return found


def _trees(rows: pd.DataFrame, *columns: str) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """The n-gram, number and columns of each tree's texts, in the order of their keys."""
    rows = rows.sort_values(["gram", "tree", "key"])
    grams, trees = rows["gram"].to_numpy(), rows["tree"].to_numpy()
    changes = np.flatnonzero((np.diff(grams) != 0) | (np.diff(trees) != 0)) + 1
    values = [rows[c].to_numpy() for c in columns]
    for a, b in zip([0, *changes], [*changes, len(rows)], strict=True):
        yield int(grams[a]), int(trees[a]), [v[a:b] for v in values]


def parities(held: pd.Series) -> pd.Series:
    """Of each set, the parity of how many values fall into each class, as bits.

    There are about two to four classes for each value. Two sets differ in at least as many values as
    their parities do.
    """
    def of(values: np.ndarray) -> bytes:
        classes = max(64, 1 << (2 * len(values)).bit_length())
        return np.packbits(np.bincount(values & (classes - 1), minlength=classes) & 1).tobytes()

    return held.map(of)


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Parities in as few classes as `size` 64-bit integers hold."""
    while bits.shape[-1] > size:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def _hopeful(rows: pd.DataFrame) -> pd.DataFrame:
    """The texts of each tree whose parities allow them to be similar to one of another group."""
    found = []
    for gram, tree, (keys, labels, n, alone, bits) in _trees(rows, "key", "label", "n", "alone", "bits"):
        bits = [np.frombuffer(b, np.uint64) for b in bits]
        sizes = np.array([len(b) for b in bits])
        alike = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()}
        stacked = {size: np.stack([bits[j] for j in members]) for size, members in alike.items()}
        hopeful = np.zeros(len(keys), bool)
        for i in np.flatnonzero(labels != labels.min()):
            for size, members in alike.items():
                common = min(size, int(sizes[i]))
                differ = np.bitwise_count(_folded(stacked[size], common) ^ _folded(bits[i], common)).sum(1, dtype=np.int64)
                differ += alone[members] + alone[i]
                near = members[(labels[members] != labels[i]) & ((100 + PERCENT) * differ <= (100 - PERCENT) * (n[members] + n[i]))]
                hopeful[near] = True
                hopeful[i] |= len(near) > 0
        if hopeful.any():
            found.append((gram, tree, keys[hopeful]))
    return pd.DataFrame(found, columns=["gram", "tree", "keys"])


def _tree_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Similar texts in different groups, among the texts of each tree; no more than it takes to join the groups."""
    found: set[tuple[int, int]] = set()
    for _, _, columns in _trees(rows, "key", "label", "n", "held"):
        found |= _pairs(*columns)
    return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


def _pairs(keys: np.ndarray, labels: np.ndarray, n: np.ndarray, held: np.ndarray) -> set[tuple[int, int]]:
    pairs, labels = set(), labels.copy()
    tree = build_tree(list(held))
    for i in np.flatnonzero(labels != labels.min()):
        if (labels == labels[i]).all():
            break
        for j, both in overlapping(tree, held[i], least_whole(int(n[i]))):
            if labels[i] != labels[j] and 100 * both >= PERCENT * (n[i] + n[j] - both):
                pairs.add((int(keys[i]), int(keys[j])))
                labels[labels == labels[j]] = labels[i]
    return pairs


def written(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def tree_places(ordered: DataFrame) -> DataFrame:
    """Which texts are compared with each other: (gram, tree, key, label), from (key, n, held, label).

    Any two similar texts of different labels share a tree. `held` has a text's n-grams in the global order.
    """
    prefix = F.slice("held", F.lit(1), F.size("held") - least_whole(F.col("n")) + 1)
    meeting = written(ordered.select("key", "label", F.explode(prefix).alias("gram")), "meetings")
    lists = meeting.groupBy("gram").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("key")).alias("who"))
    lists = written(lists.filter("least != most").drop("least", "most"), "lists")
    few = lists.filter(F.col("texts") <= TREE_TEXTS).groupBy("who", "texts").agg(F.min("gram").alias("gram"))
    places = meeting.join(few.select("gram"), "gram").select("gram", F.lit(0).cast("long").alias("tree"), "key", "label")
    many = lists.filter(F.col("texts") > TREE_TEXTS).select("gram")
    return places if many.isEmpty() else places.unionByName(_split_places(meeting.join(many, "gram"), ordered))


def _split_places(meeting: DataFrame, ordered: DataFrame) -> DataFrame:
    """`tree_places` for n-grams with many texts.

    If the n-gram is the first that two texts share, they share no more than what follows it in either
    set. That has to reach the overlap which their sizes ask for. So each text visits the size bands of
    those shorter ones it can still be similar to, and is at home in its own band if a longer one can
    be similar to it. Where many are left, they are split by the next n-gram they share, as long as
    this makes fewer rows than comparing them block by block.
    """
    band = lambda n: F.floor(F.log(n.cast("double")) * BANDS).cast("int")
    n, low = F.col("n"), least_whole(F.col("n"))
    rows = meeting.join(ordered.select("key", "n", "held"), "key").select(
        "key", "label", "n", "gram", F.size("held").alias("size"), (F.array_position("held", F.col("gram")) - 1).cast("int").alias("at"),
        F.explode(F.sequence(band(low), band(n))).alias("band"))
    shorter = F.greatest(F.exp(F.col("band") / BANDS), low.cast("double"))
    rows = rows.withColumn("least", F.ceil(PERCENT * (n + shorter) / (100 + PERCENT) - 1e-6).cast("int")).filter("size - at >= least")
    rows = rows.select("key", "label", "n", "size", "at", "least", (F.col("band") == band(n)).alias("own"), F.xxhash64("gram", "band").alias("gram"))
    places = []
    for shared in range(1, MOST_SPLITS + 1):
        overlap = F.col("size") - F.col("at") + shared - 1
        rows = written(rows.withColumn("home", F.col("own") & ((100 + PERCENT) * overlap >= 2 * PERCENT * n)), "split")
        ways = overlap - F.col("least") + 1
        groups = rows.groupBy("gram", "label").agg(
            F.count(F.lit(1)).alias("texts"), F.count_if("home").alias("homes"), F.sum(ways).alias("ways"), F.min("least").alias("least"), F.bit_xor(F.xxhash64("key", "home")).alias("who"))
        lists = groups.groupBy("gram").agg(
            F.max(F.struct("texts", "label")).alias("main"), F.sum("texts").alias("texts"), F.sum("homes").alias("homes"), F.sum("ways").alias("ways"), F.min("least").alias("least"), F.bit_xor("who").alias("who"))
        # Neither texts of the main group nor those that only visit need to meet among themselves.
        lists = lists.filter("main.texts < texts and homes > 0").withColumn("outer", F.least(F.col("texts") - F.col("main.texts"), "homes"))
        lists = lists.withColumns({"a": F.ceil(F.col("outer") / TREE_TEXTS), "b": F.ceil((F.col("texts") - F.col("outer")) / TREE_TEXTS)})
        again = (F.col("a") > 1) & (F.col("least") > shared) & (F.col("ways") < F.col("texts") * F.col("a")) & F.lit(shared < MOST_SPLITS)
        lists = written(lists.withColumn("again", again), "lists")
        last = lists.filter("not again").groupBy("who", "texts").agg(F.min(F.struct("gram", "main", "homes", "outer", "a", "b")).alias("s")).select("texts", "s.*")
        places.append(_blocks(rows.join(last.withColumnRenamed("texts", "all"), "gram")))
        more = lists.filter("again").select("gram")
        if more.isEmpty():
            break
        rows = rows.join(more, "gram").join(ordered.select("key", "held"), "key")
        rows = rows.select("key", "label", "n", "size", "at", "least", "own", "gram", F.posexplode(F.slice("held", F.col("at") + 2, ways)).alias("skipped", "next"))
        rows = rows.select("key", "label", "n", "size", (F.col("at") + 1 + F.col("skipped")).alias("at"), "least", "own", F.xxhash64("gram", "next").alias("gram"))
    result = places[0]
    for other in places[1:]:
        result = result.unionByName(other)
    return result


def _blocks(rows: DataFrame) -> DataFrame:
    """Cuts the texts of each n-gram into `a` outer and `b` inner blocks; outer ones meet all others once, two in a tree."""
    inner = F.when(F.col("all") - F.col("main.texts") == F.col("outer"), F.col("label") == F.col("main.label")).otherwise(~F.col("home"))
    own = F.pmod(F.xxhash64("key"), F.when(inner, F.col("b")).otherwise(F.greatest("a", F.lit(1))))
    zero, width = F.lit(0).cast("long"), F.col("a") + F.col("b")
    outer = F.sequence(zero, F.col("a") - 1)
    trees = F.when(inner, F.transform(outer, lambda i: i * width + own)).otherwise(F.concat(
        F.transform(F.sequence(zero, F.col("b") - 1), lambda j: own * width + j),
        F.transform(F.filter(outer, lambda i: i != own), lambda i: F.least(i, own) * width + F.col("b") + F.greatest(i, own))))
    return rows.select("gram", F.explode(trees).alias("tree"), "key", "label")


def near_copy_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `key`, `n_shingles` (size of its set) and `component_id`.

    component_id is the smallest key among the documents that links lead to, itself included.
    `key` is a long that tells documents apart; equal rows count once. Null texts and texts without
    words have empty sets and link with nothing. Other columns are left out; an empty table gives
    no rows.
    """
    docs = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    schema = "key long, n long, one long, two long, low array<long>"
    sketches = written(docs.mapInArrow(_sketches, schema), "sketches")
    same = ["n", "one", "two"]
    classes = written(sketches.filter("n > 0").groupBy(*same).agg(F.min("key").alias("first")), "classes")
    firsts = sketches.join(classes.select(F.col("first").alias("key")), "key").select("key", "n", "low").dropDuplicates(["key"])

    # Texts meet under the n-grams of their sketches, but for the most frequent ones.
    grams = firsts.select("key", "n", F.explode("low").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    ranked = grams.join(shared, "gram").groupBy("key", "n").agg(F.array_sort(F.collect_list(F.struct("texts", "gram"))).alias("held"))
    rarest = F.slice("held", F.lit(1), F.greatest(F.size("held") - least_shared(F.col("n")) + 1, F.lit(0)).cast("int"))
    met = written(ranked.select("key", F.explode(rarest).alias("g")).select("key", "g.gram"), "meetings")
    lists = met.groupBy("gram").agg(F.min("key").alias("hub"), F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("key")).alias("who")).filter("texts > 1")
    # The same texts often meet under many n-grams; one is enough.
    lists = written(lists.groupBy("who", "texts", "hub").agg(F.min("gram").alias("gram")), "lists")
    met = written(met.join(lists.select("gram", "hub", "texts"), "gram"), "groups")
    concerned = met.select("key").distinct()
    low = written(firsts.join(concerned, "key", "left_semi"), "concerned")
    # The keys are written and counted; while they are few, no other text is shuffled.
    bodies = written(docs.join(bounded_broadcast(low.select("key")), "key", "left_semi").dropDuplicates(["key"]), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose whole texts are similar enough."""
        sides = pairs.join(bodies.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        sides = sides.join(bodies.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        return sides.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")

    pairs = met.filter("key != hub").select(F.col("hub").alias("a"), F.col("key").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(low.select(F.col("key").alias(side), F.col("low").alias(f"low_{side}"), F.col("n").alias(f"n_{side}")), side)
    alike = (F.size(F.array_intersect("low_a", "low_b")) >= least_shared(F.least("n_a", "n_b"))) & (100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    links = written(linked(pairs.filter(alike).select("a", "b")), "links")
    groups = written(link_components(links), "labels")

    def label(rows: DataFrame) -> DataFrame:
        return rows.join(groups, rows["key"] == groups["node"], "left").select(rows["*"], F.coalesce("label", "key").alias("label"))

    def apart(rows: DataFrame) -> DataFrame:
        """The n-grams under which different groups meet."""
        found = rows.groupBy("gram").agg(F.min("label").alias("least_label"), F.max("label").alias("most_label"), F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("key")).alias("who"))
        return found.filter("least_label != most_label").groupBy("who", "texts", "least_label").agg(F.min("gram").alias("gram"))

    # Texts that one comparison with the first one left apart meet again with their whole sets.
    labelled = label(met.select("gram", "key"))
    left = labelled.join(apart(labelled).select("gram"), "gram", "left_semi").select("key").distinct()
    sets = written(bodies.join(left, "key", "left_semi").mapInArrow(_sets, "key long, grams array<long>"), "sets")
    grams = sets.select("key", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    place = F.shiftleft(F.least("texts", F.lit(2**15 - 1).cast("long")), 48).bitwiseOR(F.shiftrightunsigned("gram", 16))  # rare ones first
    ordered = grams.join(common, "gram").groupBy("key", "n").agg(F.array_sort(F.collect_list(place)).alias("held"))
    ordered = written(label(ordered.filter(F.size("held") >= least_whole(F.col("n")))), "ordered")
    def by_tree(rows: DataFrame, sets: DataFrame) -> GroupedData:
        """The texts of each tree with their sets; most trees are small, so a Python call takes many."""
        calls = -(-rows.count() // TREE_TEXTS) or 1
        return rows.join(sets, "key").groupBy(F.pmod(F.xxhash64("gram", "tree"), F.lit(calls)).alias("call"))

    # Whole sets are large: only texts whose parities leave hope take theirs to a tree, and the same texts to one tree.
    bits = ordered.select("key", "n", (F.col("n") - F.size("held")).cast("long").alias("alone"), F.pandas_udf(parities, "binary")("held").alias("bits"))
    rest = written(tree_places(ordered), "meetings")
    hopeful = by_tree(rest, bits).applyInPandas(_hopeful, "gram long, tree long, keys array<long>").dropDuplicates(["keys"])
    hopeful = written(hopeful.select("gram", "tree", F.explode("keys").alias("key")), "trees")
    pairs = by_tree(hopeful, ordered).applyInPandas(_tree_pairs, "a long, b long")
    more = written(linked(pairs.distinct()), "links")
    if not more.isEmpty():
        groups = written(link_components(groups.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more)), "labels")

    named = classes.join(groups, classes["first"] == groups["node"], "left").select(*same, F.coalesce("label", "first").alias("component_id"))
    rows = sketches.select("key", *same).distinct().join(named, same, "left")
    return rows.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
