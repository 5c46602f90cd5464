"""Column helpers the text operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

#: ASCII white space; everything between it is a word.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
#: Shuffled orders are cut into so many stretches, each summed up and ranked by itself.
STRETCHES = 4096


def others(df: DataFrame, *names: str) -> list[Column]:
    """The columns of df that none of the names would clash with, whatever their case."""
    taken = {n.lower() for n in names}
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken]


def word_list(text: Column) -> Column:
    """The words of a text (null: none)."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{SPACE_CLASS}+"))


def total_before(df: DataFrame, value: Column, stretch: Column, order: Sequence[Column], by: Sequence[str] = (), name: str = "before") -> DataFrame:
    """Add the sum of `value` over all rows that stand earlier in an order, for each group of `by`.

    `stretch` cuts the order into consecutive parts. The parts are summed first, so that no task
    ever sorts or sums more than one part, however large a group is. Columns of `by` hold no nulls.
    """
    rows = df.withColumns({"_value": value, "_stretch": stretch})
    earlier = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    parts = rows.groupBy(*by, "_stretch").agg(F.sum("_value").alias("_part"))
    parts = parts.select(*by, "_stretch", F.coalesce(F.sum("_part").over(earlier), zero).alias("_base"))
    joined = rows.join(parts, [*by, "_stretch"])
    return joined.withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(within), zero)).drop("_value", "_stretch", "_base")


def shuffled_total_before(df: DataFrame, value: Column, keys: Sequence[str], seed: int, by: Sequence[str] = (), name: str = "before") -> DataFrame:
    """`total_before` in a shuffled order that only the seed and the rows' keys decide."""
    place = F.xxhash64(F.lit(seed), *keys)
    return total_before(df, value, F.shiftrightunsigned(place, 64 - STRETCHES.bit_length() + 1), [place, *map(F.col, keys)], by, name)
