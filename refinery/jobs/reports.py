"""BI report jobs over the Gold tables, the dashboard bundle and named BI requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.jobs import common
from refinery.operators import reports
from refinery.operators.model import FACT_COLUMNS, daily_metrics as build_daily, entity_summary as build_summary
from refinery.operators.semantic import metric_query
from refinery.plans.bundle import dashboard_bundle, named_query
from refinery.plans.medallion import clock_column, run_clock
from refinery.session import fresh_folder
from refinery.sinks import read_csv, read_json_lines, write_csv, write_json_lines, write_parquet


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return build_summary(common.fact(spark, root), clock_column(run_clock()))


def top_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest revenue, with count, mean and quality score."""
    return reports.top_sales(_summary(spark, root), 10)


def top_entities(spark: SparkSession, root: str) -> DataFrame:
    """Top fifteen customers by revenue with every summary column."""
    return reports.top_entities(_summary(spark, root), "Total_Revenue", 15)


def sales_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohort revenue: customers grouped by the month of their first transaction."""
    return reports.sales_by_period(_summary(spark, root), "month")


def product_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Sales per source file (labelled Product), top 100 by sales with a rank."""
    return reports.product_breakdown(common.fact(spark, root))


def sales_by_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows dated within the first quarter of 2025, bounds included."""
    return reports.sales_by_date_range(common.fact(spark, root).select(*FACT_COLUMNS), "2025-01-01", "2025-03-31")


def semantic_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact view's three measures by transaction date."""
    views = {"fct_sales_transactions": common.fact(spark, root)}
    return metric_query(
        views, "fct_sales_transactions", ["transaction_date"],
        ["transaction_amount_sum", "transaction_count", "average_transaction_amount"],
    )


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the entity summary as CSV into a fresh folder and read it back with its schema."""
    summary = _summary(spark, root)
    path = write_csv(summary, fresh_folder(spark, "export_csv"))
    return read_csv(spark, path, summary.schema)


def export_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the product breakdown as JSON Lines (nulls kept) and read it back with its schema."""
    pb = reports.product_breakdown(common.fact(spark, root))
    path = write_json_lines(pb, fresh_folder(spark, "export_json"))
    return read_json_lines(spark, path, pb.schema)


def export_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily metrics as Parquet and read them back."""
    path = write_parquet(build_daily(common.fact(spark, root)), fresh_folder(spark, "export_parquet"))
    return spark.read.parquet(path)


def bi_dashboard_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Gold tables and four BI results exported as eight datasets; returns the manifest row."""
    out = fresh_folder(spark, "bi_dashboard")
    return dashboard_bundle(spark, common.silver(spark, root), out, run_clock())


def bi_named_query(spark: SparkSession, root: str) -> DataFrame:
    """One response row per BI query name, with the result rows as a JSON array."""
    s = common.silver(spark, root)
    t = run_clock()
    names = ["top_sales", "top_customers", "sales_by_period", "product_breakdown"]
    responses = [named_query(s, n, t) for n in names]
    out = responses[0]
    for r in responses[1:]:
        out = out.unionByName(r)
    return out
