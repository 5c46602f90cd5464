"""Writers for layer outputs and report exports (CSV, JSON Lines, Parquet).

Every writer produces a folder of part files, so writes stay parallel. CSV keeps
values untrimmed and quotes escaped, writes empty strings as ``""`` and nulls
as ``\\N`` (Spark's reader would turn an unmarked empty field and ``""``
alike into null), so reading back returns exactly what was written. JSON Lines keep null fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV part files with a header; returns the folder."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a known schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as JSON Lines, one object per row, every field present, ISO dates."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None, tasks: int = 0) -> str:
    """Write ``df`` as Parquet, optionally partitioned into folders by columns.

    A partitioned write first rebalances rows by the partition columns, so each
    folder is written by few tasks (few files) while adaptive execution still
    splits a folder too large for one task and merges tiny ones. A split task leaves a part of each of its
    folders in every piece, so for many folders say with ``tasks`` how many to deal them to at least.
    """
    if partition_by:
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.hint("rebalance", max(tasks, usual), *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


WRITERS = {"csv": write_csv, "json": write_json_lines, "parquet": write_parquet}


def export(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Export a table in one of the supported formats."""
    if fmt not in WRITERS:
        raise ValueError(f"unknown export format {fmt!r}")
    return WRITERS[fmt](df, path, mode)


def replace_partitions(rows: DataFrame, path: str, by: list[str], touched: DataFrame, gathered: bool = False) -> None:
    """Put ``rows`` in place of the partitions that ``touched`` names by the columns ``by``; others stay.

    ``touched`` has at least the partitions of ``rows``. One that has no rows any more is left empty,
    as an overwrite alone would keep its old rows. ``rows`` must not be read from ``path`` itself.
    A run that breaks off can be repeated. ``gathered`` says that few tasks hold rows of one partition,
    so that they needn't be shuffled before they are written.
    """
    spark = rows.sparkSession
    write = (rows if gathered else rows.hint("rebalance", *by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write.partitionBy(*by).parquet(path)
    match = [touched[c].eqNullSafe(rows[c]) for c in by]
    empty = rows.drop(*by).limit(0)
    for gone in touched.join(rows.select(*by).distinct(), match, "left_anti").distinct().toLocalIterator():
        part = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if gone[c] is None else gone[c]}" for c in by)
        spark.createDataFrame([], empty.schema).write.mode("overwrite").parquet(f"{path}/{part}")
