"""Global ranks without a single-partition window.

A rank over a whole table usually means ``Window.orderBy`` with no partition,
which moves every row to one task. Here the table is first reduced to its
distinct values with counts (so a value shared by millions of rows is one row),
range-partitioned by value, and ranked with per-partition running sums plus
the offsets of earlier partitions (one small number per partition and group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from refinery.functions.numbers import clean_double
from refinery.session import work_root


def value_ranks(df: DataFrame, value: str, ascending: bool = True, partitions: int | None = None,
                by: str | None = None) -> DataFrame:
    """Distinct values of ``value`` with ``rank`` = 1 + rows whose value comes strictly before.

    Ties share the lowest rank (SQL ``RANK``). Nulls are not ranked. With
    ``by`` the ranks restart for every value of that column (for example one
    ranking per measure), all in the same pass.
    """
    spark = df.sparkSession
    work_root(spark)
    keys = [by] if by else []
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    ranged = counts.repartitionByRange(parts, *[F.col(k).asc() for k in keys], order).select(
        "*", F.spark_partition_id().alias("_p")).checkpoint()
    totals = ranged.groupBy(*keys, "_p").agg(F.sum("_n").alias("_t"))
    w_off = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_p", F.coalesce(F.sum("_t").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy("_p", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(*keys, value, "_p", F.coalesce(F.sum("_n").over(w_in), F.lit(0)).alias("_before"))
    return local.join(F.broadcast(offsets), [*keys, "_p"]).select(
        *keys, value, (F.col("_off") + F.col("_before") + 1).alias("rank"))


def exact_medians(df: DataFrame, columns: list[str], by: str) -> DataFrame:
    """The median of each numeric column per value of ``by``, as ``_med_<column>``; 0 where there are no numbers.

    With an even count it is the mean of the two middle values. Values are ranked over range
    partitions, so a group may have any number of different ones. Rows with a null ``by`` are one group.
    """
    value = lambda c: F.struct(F.lit(c).alias("column"), clean_double(F.col(c)).alias("value"))
    long = df.select(F.col(by).alias("_by"), F.explode(F.array(*map(value, columns))).alias("c")).select(
        F.struct("_by", "c.column").alias("group"), "c.value").filter("value is not null")
    middle = long.groupBy("group").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("group", "g")
    ranked = value_ranks(long, "value", by="group")
    # The value at a position is the largest one that starts at it or before.
    at = lambda position: F.max(F.when(F.col("rank") <= F.expr(position), F.col("value")))
    medians = ranked.join(middle, ranked["group"] == middle["g"]).groupBy("group").agg(((at("(n + 1) div 2") + at("n div 2 + 1")) / 2).alias("median"))
    wide = medians.groupBy(F.col("group._by").alias("_by")).agg(
        *[F.max(F.when(F.col("group.column") == c, F.col("median"))).alias(f"_med_{c}") for c in columns])
    groups = df.select(by).distinct()
    return groups.join(wide, groups[by].eqNullSafe(wide["_by"]), "left").select(
        by, *[F.coalesce(f"_med_{c}", F.lit(0.0)).alias(f"_med_{c}") for c in columns])


def quintile_score(rank: str, n: int | str) -> F.Column:
    """Score 1..5 from a rank among ``n`` items: 1 + floor(5 (rank - 1) / n)."""
    total = F.col(n) if isinstance(n, str) else F.lit(n)
    return (F.floor(F.lit(5) * (F.col(rank) - 1) / total) + 1).cast("int")
