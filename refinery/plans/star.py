"""Publishing a fact table and its dimensions as a star schema whose keys always resolve."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from refinery.functions.joins import bounded_broadcast

UNKNOWN = "UNKNOWN"


class UnresolvedKeys(ValueError):
    """A fact key has no member, or more than one, in its dimension."""


def with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension and one member whose key is ``UNKNOWN`` and whose other columns are null."""
    other = [F.lit(None).cast(f.dataType).alias(f.name) for f in dimension.schema.fields if f.name != key]
    unknown = dimension.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key), *other)
    return dimension.unionByName(unknown)


def known_key(rows: DataFrame, column: str, dimension: DataFrame, member: str, key: str) -> DataFrame:
    """``rows`` with ``key``: the text of ``column`` if the dimension's column ``member`` holds it, else ``UNKNOWN``."""
    members = dimension.select(F.col(member).alias("_member")).filter("_member is not null").distinct()
    members = bounded_broadcast(members)
    joined = rows.join(members, rows[column] == members["_member"], "left")
    return joined.withColumn(key, F.coalesce(F.col("_member").cast("string"), F.lit(UNKNOWN))).drop("_member")


def date_key(day: Column) -> Column:
    return F.coalesce(F.date_format(day, "yyyyMMdd"), F.lit(UNKNOWN))


def calendar(days: DataFrame, day: str) -> DataFrame:
    """Every day from the first to the last one of a column, with its key, year, month and weekday (Monday: 1)."""
    span = days.agg(F.min(day).alias("first"), F.max(day).alias("last")).filter("first is not null")
    each = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return each.select(date_key(F.col("day")).alias("date_key"), "day", F.year("day").alias("year"), F.month("day").alias("month"), (F.weekday("day") + 1).alias("weekday"))


def publish(spark: SparkSession, fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str]], out: str) -> DataFrame:
    """Write the dimensions, given as {folder: (table, key)}, and the fact below ``out``; returns the fact as written.

    The fact has a column named like each key. Raises :class:`UnresolvedKeys`, before the fact is
    written, if a key that it uses doesn't occur exactly once in its dimension. Each check computes
    its key column anew, so the fact should come from stored tables.
    """
    for folder, (table, key) in dimensions.items():
        path = os.path.join(out, folder)
        table.write.parquet(path)
        members = spark.read.parquet(path).groupBy(key).agg(F.count(F.lit(1)).alias("_members"))
        used = fact.select(F.col(key).alias("_key")).distinct()
        wrong = used.join(members, F.col("_key") == F.col(key), "left").filter("coalesce(_members, 0) != 1").select("_key").head(5)
        if wrong:
            raise UnresolvedKeys(f"{key} doesn't resolve in {folder}: {[r['_key'] for r in wrong]}")
    path = os.path.join(out, "fact")
    fact.write.parquet(path)
    return spark.read.parquet(path)
