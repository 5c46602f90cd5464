"""BI reports over the Gold tables: rankings, cohorts, breakdowns, ranges, semantic metrics.

Rankings use a top-k sort (``TakeOrderedAndProject``) and number the few kept
rows afterwards, so no window ever runs over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import NumericType

from refinery.functions.ids import period_label

SUMMARY_COLUMNS = [
    "entity_id", "Total_Revenue", "Transaction_Count", "Average_Transaction",
    "First_Seen", "Last_Seen", "Quality_Score", "layer", "timestamp",
]


def ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Keep the first ``n`` rows in ``order`` and prepend ``rank`` 1..n (ties get distinct ranks)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_sales(summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Top entities by revenue, ties by entity id in binary string order ('10' before '9').

    The label is ``customer_name`` or ``name`` when the summary has one, else ``entity_id``.
    """
    label = next((c for c in ["customer_name", "name"] if c in summary.columns), "entity_id")
    cols = [label, "Total_Revenue", "Transaction_Count", "Average_Transaction", "Quality_Score"]
    order = [F.col("Total_Revenue").desc(), F.col("entity_id").asc()]
    base = summary.select(*dict.fromkeys(cols + ["entity_id"]))
    return ranked(base, order, top_n).select("rank", *cols)


def top_entities(summary: DataFrame, metric: str = "Total_Revenue", top_n: int = 10) -> DataFrame:
    """Top entities by any numeric summary column, keeping every column; unknown metrics are an error."""
    if metric not in summary.columns or not isinstance(summary.schema[metric].dataType, NumericType):
        raise ValueError(f"unknown metric {metric!r}")
    return ranked(summary, [F.col(metric).desc(), F.col("entity_id").asc()], top_n)


def sales_by_period(summary: DataFrame, grain: str = "month") -> DataFrame:
    """Cohort revenue: entities grouped by the period of their *first* transaction.

    All of an entity's lifetime revenue lands in its first period; entities
    without a dated transaction are left out. Ordered by period.
    """
    label = period_label(F.col("First_Seen"), grain)
    return (
        summary.filter(F.col("First_Seen").isNotNull())
        .groupBy(label.alias("period"))
        .agg(
            F.sum("Total_Revenue").alias("Total_Revenue"),
            F.count_distinct("entity_id").alias("Customer_Count"),
            F.avg("Total_Revenue").alias("Avg_Revenue_Per_Customer"),
        )
        .orderBy("period")
    )


def product_breakdown(fact: DataFrame, top_n: int = 100) -> DataFrame:
    """Sales per source file name (labelled Product): total, count, mean, valid rows; top 100 by sales."""
    agg = fact.groupBy(F.col("source_file").alias("Product")).agg(
        F.sum("transaction_amount").alias("Total_Sales"),
        F.count(F.lit(1)).alias("Transaction_Count"),
        F.count_if("is_valid_record").alias("Valid_Records"),
    )
    agg = agg.select(
        "Product", "Total_Sales", "Transaction_Count",
        (F.col("Total_Sales") / F.col("Transaction_Count")).alias("Average_Transaction"),
        "Valid_Records",
    )
    return ranked(agg, [F.col("Total_Sales").desc(), F.col("Product").asc()], top_n)


def sales_by_date_range(fact: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Fact rows with ``start <= transaction_date <= end``; with no bounds every row, null dates included."""
    out = fact
    if start is not None:
        out = out.filter(F.col("transaction_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("transaction_date") <= F.lit(end).cast("date"))
    return out


def preview(lines: DataFrame, n: int = 5, by: str = "file_id", order: str = "row_no") -> DataFrame:
    """The first ``n`` lines of every file in line order, numbered by ``position``.

    A per-file top-n window: Spark inserts a partial group limit before the
    shuffle, so only n rows per file and map task travel.
    """
    w = Window.partitionBy(by).orderBy(order)
    return lines.select(F.row_number().over(w).cast("int").alias("position"), "*").filter(F.col("position") <= n)
