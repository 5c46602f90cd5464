"""Shared loading steps of the jobs: land the sales lines, clean them, model them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.operators.clean import SilverResult, clean
from refinery.operators.landing import land
from refinery.operators.model import fact_transactions
from refinery.session import apply_job_settings
from refinery.sources.tables import read_lines, read_table

BRONZE_COLUMNS = [
    "file_id", "row_no", "sale_id", "name", "amount", "quantity", "sale_date", "phone", "email",
    "store_id", "product_id", "status", "note", "batch_id", "_ingestion_timestamp", "_source_system",
    "source_file", "layer",
]
SILVER_COLUMNS = [
    "file_id", "row_no", "sale_id", "name", "amount", "quantity", "sale_date", "phone", "email",
    "store_id", "product_id", "raw_status", "note", "batch_id", "_ingestion_timestamp", "_source_system",
    "source_file", "is_valid_record", "error_reason", "status", "layer",
]
USER_COLUMNS = ["sale_id", "name", "amount", "quantity", "sale_date", "phone", "email",
                "store_id", "product_id", "status", "note"]
SALES_KEYS = ["sale_id", "store_id", "product_id"]


def uploads(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, "uploads")


def manifest_size(upl: DataFrame) -> tuple[int, int]:
    """Rows of the upload manifest and a proven bound on its batches (distinct batches plus the null batch)."""
    r = upl.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("batch_id").alias("b")).first()
    return r["n"], r["b"] + 1


def batch_bound(upl: DataFrame) -> int:
    return manifest_size(upl)[1]


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of every sales line (with hidden row order)."""
    upl = uploads(spark, root)
    return land(read_lines(spark, root, "receipts"), upl, manifest_rows=manifest_size(upl)[0])


def cleaned(spark: SparkSession, root: str, window: bool = True) -> SilverResult:
    """The Silver cleaning of every batch, lazily."""
    upl = uploads(spark, root)
    rows, batches = manifest_size(upl)
    b = land(read_lines(spark, root, "receipts"), upl, manifest_rows=rows)
    return clean(b, keys=SALES_KEYS, batch_bound=batches, window=window)


def silver(spark: SparkSession, root: str, window: bool = True) -> DataFrame:
    return cleaned(spark, root, window).silver


def fact(spark: SparkSession, root: str, carry: list[str] | None = None, window: bool = True) -> DataFrame:
    """Sales fact with the fixed roles: entity = name, date = sale_date, amount = amount."""
    return fact_transactions(silver(spark, root, window), entity="name", date="sale_date", amount="amount", carry=carry)
