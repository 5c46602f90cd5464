"""Jobs over uploaded files that are still raw bytes: readers, drift report, Bronze landing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.functions.text import strip_unicode
from refinery.jobs import common
from refinery.operators.landing import land, upload_manifest
from refinery.plans.medallion import run_clock, run_gold, run_silver
from refinery.session import fresh_folder
from refinery.sinks import write_parquet
from refinery.sources.blobs import SALES_COLUMNS, decode_rows, headers, typed_blobs
from refinery.sources.tables import read_table


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_blobs(read_table(spark, root, "file_blobs"), common.uploads(spark, root))


def scan_csv_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded CSV decoded into rows, header names matched to the sales columns ignoring case."""
    return decode_rows(_typed(spark, root).filter(F.col("reader") == "csv"))


def scan_workbook_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded workbook's first sheet decoded into rows (first row is the header)."""
    return decode_rows(_typed(spark, root).filter(F.col("reader") == "workbook"))


def upload_reader_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: the reader its extension picks, whether it is supported, rows and columns read."""
    typed = _typed(spark, root).cache()
    rows = decode_rows(typed).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"))
    cols = headers(typed).select("file_id", F.size("header").cast("int").alias("columns_read"))
    out = typed.select("file_id", "file_name", "reader").join(rows, "file_id", "left").join(cols, "file_id", "left")
    return out.select(
        "file_id", "file_name", "reader", F.col("reader").isNotNull().alias("supported"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("columns_read", F.lit(0)).cast("int").alias("columns_read"),
    )


BLOB_BRONZE_COLUMNS = ["file_id", "line_no"] + SALES_COLUMNS + [
    "batch_id", "_ingestion_timestamp", "_source_system", "source_file", "layer",
]


def blob_bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Decoded CSV and workbook rows landed as Bronze with lineage; writes them per batch and lists skipped files."""
    upl = common.uploads(spark, root)
    typed = _typed(spark, root)
    rows = decode_rows(typed)
    manifest = upload_manifest(upl).select(
        "file_id", "batch_id", "_ingestion_timestamp", F.col("source_system").alias("_source_system"),
        F.col("file_name").alias("source_file"),
    )
    landed = rows.join(manifest, "file_id", "left").select(*BLOB_BRONZE_COLUMNS[:-1], F.lit("bronze").alias("layer"))
    out = fresh_folder(spark, "blob_bronze")
    write_parquet(landed, os.path.join(out, "bronze"), partition_by=["batch_id"])
    skipped = typed.filter(F.col("reader").isNull()).select("file_id", "file_name")
    write_parquet(skipped, os.path.join(out, "skipped_files"))
    back = spark.read.schema(landed.schema).parquet(os.path.join(out, "bronze"))
    return back.select(*BLOB_BRONZE_COLUMNS)


def schema_drift_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per decoded CSV or workbook: header as written, missing and extra columns, case and order drift."""
    h = headers(_typed(spark, root)).filter(F.col("decoded") == "yes")
    canon = F.array(*[F.lit(c) for c in SALES_COLUMNS])
    lower = F.transform("header", lambda x: F.lower(x))
    matched = F.filter(lower, lambda x: F.array_contains(canon, x))
    canon_present = F.filter(canon, lambda c: F.array_contains(lower, c))
    return h.select(
        "file_id",
        "header",
        F.filter(canon, lambda c: ~F.array_contains(lower, c)).alias("missing_columns"),
        F.filter("header", lambda x: ~F.array_contains(canon, F.lower(x))).alias("extra_columns"),
        F.exists("header", lambda x: F.array_contains(canon, F.lower(x)) & ~F.array_contains(canon, x)).alias("case_differs"),
        (F.array_distinct(matched) != canon_present).alias("order_differs"),
    )


#: Columns of uploaded sales that hold whole numbers.
WHOLE_NUMBERS = ["sale_id", "quantity", "store_id", "product_id"]


def uploaded_files_to_gold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From uploaded CSV files and workbooks, as bytes, to the customer summary.

    Writes the three layers, rejected rows and ``unread_files`` (unsupported or damaged ones) below
    ``out``, or a fresh folder. Text that isn't a whole number within 64 bits becomes null in columns
    that hold such numbers.
    """
    out = out or fresh_folder(spark, "files-to-gold")
    typed, upl = _typed(spark, root), common.uploads(spark, root)
    read = headers(typed).filter("decoded = 'yes'").select("file_id")
    write_parquet(typed.join(read, "file_id", "left_anti").select("file_id", "file_name", F.col("reader").isNotNull().alias("supported")), os.path.join(out, "unread_files"))
    landed = land(decode_rows(typed), upl, position=["file_id", "line_no"])
    bronze = spark.read.schema(landed.schema).parquet(write_parquet(landed, os.path.join(out, "bronze")))
    whole = lambda c: F.regexp_extract(strip_unicode(F.col(c)), r"^([+-]?[0-9]+)(\.0+)?$", 1).try_cast("long")
    silver = run_silver(spark, bronze.withColumns({c: whole(c) for c in WHOLE_NUMBERS}), os.path.join(out, "silver_layer"), run_clock(),
                        batch_bound=common.batch_bound(upl), keys=common.SALES_KEYS).silver
    return run_gold(spark, silver, os.path.join(out, "gold_layer"), run_clock(), entity="name", date="sale_date", amount="amount").summary
