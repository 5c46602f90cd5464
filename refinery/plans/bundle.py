"""The BI dashboard bundle and named BI requests.

The bundle writes the fact once and builds every other dataset from the
written fact, then records a one-row manifest of what it exported.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from refinery.operators import reports
from refinery.operators.model import (
    FACT_COLUMNS, daily_metrics, dim_entities, entity_lifetime_value, entity_summary, fact_transactions,
)
from refinery.plans.medallion import clock_column
from refinery.sinks import export, read_csv, write_json_lines

#: Exported datasets of the bundle: name, format, and what they hold.
BUNDLE_EXPORTS = [
    ("fact_sales", "parquet"),
    ("dim_customers", "parquet"),
    ("mtr_daily", "parquet"),
    ("mtr_clv", "parquet"),
    ("top_sales", "json"),
    ("product_breakdown", "json"),
    ("top_customers", "csv"),
    ("sales_by_period", "csv"),
]

MANIFEST_SCHEMA = StructType([
    StructField("Export_Date", TimestampType()),
    StructField("Gold_Rows", LongType()),
    StructField("Fact_Sales_Rows", LongType()),
    StructField("Customers", LongType()),
    StructField("Daily_Metrics", LongType()),
    StructField("Top_Sales_Count", LongType()),
    StructField("Top_Customers_Count", LongType()),
    StructField("Total_Revenue", DoubleType()),
    StructField("Avg_Transaction", DoubleType()),
    StructField("Files_Exported", LongType()),
    StructField("Export_Location", StringType()),
    StructField("Exports", ArrayType(StringType())),
])


def dashboard_bundle(spark: SparkSession, silver: DataFrame, out: str, run_time: dt.datetime) -> DataFrame:
    """Export eight datasets (four Parquet, two JSON Lines, two CSV) and return the manifest row."""
    t = clock_column(run_time)
    fact_path = os.path.join(out, "fact_sales")
    export(fact_transactions(silver).select(*FACT_COLUMNS), fact_path, "parquet")
    fact = spark.read.parquet(fact_path)
    summary = entity_summary(fact, t)
    # The dimension needs only each row's entity and batch time, both on the fact;
    # deriving it from the written fact avoids a second cleaning pass.
    entities = fact.filter(F.col("entity_id") != "UNKNOWN").select(
        F.col("entity_id").alias("name"), F.col("ingestion_timestamp").alias("_ingestion_timestamp"))
    datasets = {
        "dim_customers": dim_entities(entities, entity="name"),
        "mtr_daily": daily_metrics(fact),
        "mtr_clv": entity_lifetime_value(fact),
        "top_sales": reports.top_sales(summary, 20),
        "product_breakdown": reports.product_breakdown(fact),
        "top_customers": reports.top_entities(summary, "Total_Revenue", 15),
        "sales_by_period": reports.sales_by_period(summary, "month"),
    }
    formats = dict(BUNDLE_EXPORTS)
    counts = {"fact_sales": fact.count()}
    for name, df in datasets.items():
        path = os.path.join(out, name)
        export(df, path, formats[name])
        counts[name] = (read_csv(spark, path, df.schema) if formats[name] == "csv" else spark.read.format(formats[name]).load(path)).count()
    totals = summary.agg(
        F.count(F.lit(1)).alias("n"), F.sum("Total_Revenue").alias("rev"), F.avg("Average_Transaction").alias("avg")
    ).first()
    row = (
        run_time, totals["n"], counts["fact_sales"], counts["dim_customers"], counts["mtr_daily"],
        counts["top_sales"], counts["top_customers"], float(totals["rev"] or 0.0), float(totals["avg"] or 0.0),
        len(BUNDLE_EXPORTS), out, [n for n, _ in BUNDLE_EXPORTS],
    )
    manifest = spark.createDataFrame([row], MANIFEST_SCHEMA)
    write_json_lines(manifest, os.path.join(out, "export_summary"))
    return manifest


#: BI requests by name: how to compute each result from the entity summary or fact.
QUERY_NAMES = ["top_sales", "top_customers", "sales_by_period", "product_breakdown"]


def bi_result(silver: DataFrame, name: str, run_time: dt.datetime, params: dict | None = None) -> tuple[DataFrame, str]:
    """The result of one named BI request and the column giving its row order."""
    params = params or {}
    fact = fact_transactions(silver)
    summary = entity_summary(fact, clock_column(run_time))
    if name == "top_sales":
        return reports.top_sales(summary, params.get("top_n", 10)), "rank"
    if name == "top_customers":
        return reports.top_entities(summary, params.get("metric", "Total_Revenue"), params.get("top_n", 10)), "rank"
    if name == "sales_by_period":
        return reports.sales_by_period(summary, params.get("period", "month")), "period"
    if name == "product_breakdown":
        return reports.product_breakdown(fact), "rank"
    raise ValueError(f"unknown BI query {name!r}; use one of {QUERY_NAMES}")


def named_query(silver: DataFrame, name: str, run_time: dt.datetime, params: dict | None = None) -> DataFrame:
    """A one-row response: status, query name, row count, the rows as a JSON array, response time.

    Results are bounded (top-k lists and one row per period), so gathering them
    into one array is safe; nulls are kept in the JSON.
    """
    result, order = bi_result(silver, name, run_time, params)
    packed = result.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_k"), F.struct(*result.columns).alias("_v")))).alias("_rows"),
    )
    data = F.to_json(F.transform(F.col("_rows"), lambda x: x["_v"]), {"ignoreNullFields": "false"})
    return packed.select(
        F.lit(name).alias("query_type"),
        F.lit("success").alias("status"),
        F.col("row_count"),
        data.alias("data"),
        clock_column(run_time).alias("timestamp"),
    )
