"""Reproducible shuffling into shards of equal row counts, by a permutation that can be computed.

Rows are numbered from 0, and a Feistel network permutes the numbers: anyone who knows the row
count and the seed can compute where row i went without looking anything up. The network works on
pairs of digits to the smallest base whose square holds every number, so only a few results fall
beyond the last row; those are permuted again until they fall inside ("cycle walking").
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from refinery.llm.columns import others, shuffled_total_before

ROUNDS = 4


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place from 0 to rows - 1 to which a permutation moves the row with this number."""
    base = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    beyond = base * base - rows

    def pair(high: Column, low: Column) -> Column:
        return F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))

    def once(place: Column) -> Column:
        return F.reduce(
            F.array(*[F.lit(k) for k in range(ROUNDS)]),
            pair((place - place % base) / base, place % base),
            lambda p, k: pair(p["low"], (p["high"] + F.pmod(F.xxhash64(F.lit(seed), k, p["low"]), F.lit(base))) % base),
            lambda p: p["high"] * base + p["low"],
        )

    if not beyond:
        return once(number)
    # A walk visits no number twice, so it ends after as many steps as there are numbers beyond
    # the last row. In large tables far fewer do: each step leaves a share of 2 / base outside.
    steps = beyond if base <= 32 else min(beyond, math.ceil(2 + 80 / math.log(base / 2)))
    place = F.reduce(F.sequence(F.lit(1), F.lit(steps)), once(number), lambda p, _: F.when(p < rows, p).otherwise(once(p)))
    return F.when(place < rows, place).otherwise(F.raise_error(F.lit("a walk didn't end")).cast("long"))


def shard_rows(df: DataFrame, keys: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (from 0) and `slot` (from 0 without gaps in each shard): a seeded shuffle of all rows.

    Shards differ by at most one row. `keys` identify a row; they may be null, and rows that agree
    in them still get places of their own. The result depends on the rows, the seed and the number
    of shards only, not on files or partitions. An empty table stays empty. Columns of df called
    shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    rows = df.count()
    numbered = shuffled_total_before(df.select(*others(df, "shard", "slot")), F.lit(1), keys, seed, name="_number")
    placed = numbered.withColumn("_number", permuted(F.col("_number"), rows, seed))
    return placed.select(
        *others(placed, "_number"),
        (F.col("_number") % shards).cast("int").alias("shard"),
        F.expr(f"_number div {shards}").alias("slot"),
    )
