"""Heavy hitters: the most frequent values of a column, estimated in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def heavy_hitters(df: DataFrame, column: str, top: int, tracked: int = 10000) -> DataFrame:
    """The ``top`` most frequent values of ``column`` as (item, est_count); nulls don't count.

    Tasks summarize their rows before the shuffle and keep about ``tracked``
    values each. Of N rows, an estimate is off by less than 3.5 * N / ``tracked``.
    """
    found = df.select(F.col(column).cast("string").alias("item")).filter("item is not null")
    found = found.agg(F.expr(f"approx_top_k(item, {int(top)}, {int(tracked)})").alias("found"))
    return found.select(F.explode("found").alias("f")).select("f.item", F.col("f.count").alias("est_count"))
