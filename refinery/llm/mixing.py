"""Mixing sources of text so that each contributes a target share of the words.

Every source is shuffled, laid out as one stream of words that repeats from its start, and cut into
blocks of equal length. A low-discrepancy schedule says which source fills each slot of the mix:
multiples of the golden ratio, taken modulo 1, fall evenly over the sources' cumulative weights, so
any stretch of the mix holds the sources in nearly their target shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from refinery.llm.columns import shuffled_total_before, total_before
from refinery.session import work_root

#: Words of one block.
BLOCK_WORDS = 1024
#: A source is repeated at most so often.
MOST_REPEATS = 3
#: The weights that sources get by name, in turn.
WEIGHTS = (1, 2, 3)

_GOLDEN = 0.6180339887498949
_CELLS = 4096  # equal parts of 0 to 1, by which slots find their source
_STRETCH = 1 << 16  # slots that are ranked together


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """From (source, source_size): `source_no` from 0 by name, nulls last, and `target` in words.

    The targets add up to the size of all sources and are in proportion to the weights, except
    where `most` times a source's size is less; the others share what it can't give. One row per
    source goes through one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("source_no", (F.row_number().over(by_name) - 1).cast("long"))
    rows = rows.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(most))).withColumn("reach", F.col("limit") / F.col("weight"))
    # Sources fill up in the order of reach. The level (words per weight) is right where it is the
    # first that the next source can bear.
    filling = Window.orderBy("reach", "source_no")
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = rows.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0))),
    )
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "source_no", "level"))).over(everything)["level"]
    return rows.select("source", "source_no", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(slot, source_no, block): the mix in order, each slot with the number of its source's block."""
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.greatest(F.sum("target").over(Window.partitionBy()), F.lit(1.0))
    shares = targets.filter("target > 0").select(
        "source_no", (F.coalesce(F.sum("target").over(before), F.lit(0.0)) / whole).alias("low"), (F.col("target") / whole).alias("share"))
    shares = shares.withColumn("high", F.coalesce(F.lead("low").over(Window.orderBy("source_no")), F.lit(1.0)))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))))
    high, low = F.floor(F.col("id") / _STRETCH), F.col("id") % _STRETCH
    points = targets.sparkSession.range(slots).select(
        F.col("id").alias("slot"), ((high * (_GOLDEN * _STRETCH % 1) + (low + 0.5) * _GOLDEN) % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    filled = points.join(cells, "cell").filter("point >= low and point < high").select("slot", "source_no")
    return total_before(filled, F.lit(1), F.floor(F.col("slot") / _STRETCH), [F.col("slot")], ["source_no"], "block")


def mix(docs: DataFrame, key: str, source: str, size: Column, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The pieces of the mix: which words of which document stand in which slot.

    Returns `key`, `size`, `source_size`, `target` and for each piece `slot` (order of the mix),
    `repeat` (from 0), `start` (the document's words before the piece) and `words`. A document the
    mix doesn't take has one row whose slot is null and whose words are 0. Documents without words
    add none. A null source is a source of its own; repeated rows count as often as they occur; an
    empty table gives an empty mix. The seed decides the order within each source.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.cast("long").alias("size"))
    work_root(docs.sparkSession)  # where checkpoints go
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    known = targets.withColumn("quota", F.round("target").cast("long"))
    rows = rows.join(known, rows["source"].eqNullSafe(known["source"])).drop("source")
    laid = shuffled_total_before(rows, F.col("size"), ["key", "size"], seed, ["source_no"])
    # The source's stream repeats until its quota is reached.
    begin = F.col("before") + F.col("repeat") * F.col("source_size")
    repeats = F.when((F.col("size") > 0) & (F.col("quota") > F.col("before")),
                     F.sequence(F.lit(0).cast("long"), F.expr("(quota - before - 1) div source_size")))
    laid = laid.withColumn("repeat", F.explode_outer(repeats)).withColumn("begin", begin)
    laid = laid.withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("quota")))
    cut = laid.withColumn("block", F.explode_outer(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
    first = F.greatest(F.col("begin"), F.col("block") * block_words)
    last = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    blocks = known.agg(F.sum(F.ceil(F.col("quota") / block_words))).first()[0] or 0
    slots = schedule(targets, blocks)
    # The schedule gives each source its share but for a few slots; blocks left over follow at the end.
    return cut.join(slots, ["source_no", "block"], "left").select(
        F.col("key").alias(key), "size", "source_size", "target",
        F.when(F.col("block").isNotNull(), F.coalesce("slot", F.col("block") + blocks)).alias("slot"),
        "repeat", (first - F.col("begin")).alias("start"), F.coalesce(last - first, F.lit(0).cast("long")).alias("words"))
