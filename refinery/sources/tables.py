"""Reading the landing tables.

Every line read from Parquet gets a physical identity (the file it sits in and
its row index there), so exact repeated copies of one line can still be told
apart deterministically, even after a task is retried.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.session import apply_job_settings

LINE_UID = "_line_uid"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame, by: str | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task,
    leaving the row-level parsing that follows on one core. Only such scans
    are redistributed, by hash of a unique column when there is one (no sort
    needed, deterministic on retry), else round-robin; a large input already
    splits into many partitions and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, by) if by else df.repartition(cores)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the landing area (and pin the job settings on the session)."""
    apply_job_settings(spark)
    return spread(spark.read.parquet(table_path(root, name)))


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of file lines, adding ``_line_uid``, a deterministic per-row identity.

    The identity combines a hash of the physical Parquet file with the row's
    index in it, both taken from the scan's hidden metadata.
    """
    apply_job_settings(spark)
    df = spark.read.parquet(table_path(root, name))
    return spread(df.select(
        *[F.col(c) for c in df.columns],
        F.struct(F.xxhash64(F.col("_metadata.file_path")).alias("f"), F.col("_metadata.row_index").alias("i")).alias(LINE_UID),
    ), by=LINE_UID)


def with_line_uid(df: DataFrame) -> DataFrame:
    """Give a DataFrame without scan metadata a per-row identity (in-memory inputs)."""
    if LINE_UID in df.columns:
        return df
    return df.withColumn(LINE_UID, F.struct(F.lit(0).cast("bigint").alias("f"), F.monotonically_increasing_id().alias("i")))
