"""Bronze landing: stamp every line of an uploaded file with its lineage.

Nothing is trimmed, parsed or retyped here. The batch time of a line is the
earliest upload time among all files sharing its upload batch, so files of one
batch share one ``_ingestion_timestamp`` however they arrive.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.functions.dates import batch_time_text
from refinery.functions.joins import bounded_broadcast
from refinery.sources.tables import LINE_UID, with_line_uid

#: Lineage columns Bronze appends to the user columns, in this order.
LINEAGE = ["batch_id", "_ingestion_timestamp", "_source_system", "source_file", "layer"]
#: Hidden sort key giving the upload order of lines: upload time, file, line, copy.
ROW_ORDER = "_row_order"
#: Columns that locate a line inside its uploaded file.
POSITION = ["file_id", "row_no"]


def upload_manifest(uploads: DataFrame) -> DataFrame:
    """One row per uploaded file with its batch time (earliest upload of its batch)."""
    starts = uploads.groupBy("batch_id").agg(F.min("uploaded_at").alias("_batch_start"))
    return (
        uploads.join(starts, "batch_id", "left")
        .select(
            "file_id",
            "batch_id",
            "file_name",
            "source_system",
            "uploaded_at",
            "_batch_start",
            batch_time_text(F.col("_batch_start")).alias("_ingestion_timestamp"),
        )
    )


def land(lines: DataFrame, uploads: DataFrame, position: list[str] | None = None,
         manifest_rows: int | None = None) -> DataFrame:
    """Land file lines as Bronze rows.

    ``lines`` carries ``file_id`` (and usually ``row_no``) plus the user columns;
    ``uploads`` is the manifest. One output row per input line, repeats kept.
    Output columns: position columns, user columns in table order (renamed to
    ``raw_<name>`` if they clash with a lineage name), the lineage columns, and
    the hidden ``_row_order``. A line whose file is missing from the manifest
    keeps its values with null batch and lineage. ``manifest_rows`` is the
    manifest's row count when the caller knows it; the manifest is broadcast
    only when it is small enough.
    """
    lines = with_line_uid(lines)
    position = [c for c in (position or POSITION) if c in lines.columns]
    user = [c for c in lines.columns if c not in position and c != LINE_UID]
    manifest = upload_manifest(uploads)
    manifest = bounded_broadcast(manifest, known_rows=manifest_rows)
    joined = lines.alias("l").join(manifest.alias("m"), F.col("l.file_id") == F.col("m.file_id"), "left")
    order_parts = [F.col("m.uploaded_at").alias("uploaded_at")]
    order_parts += [F.col(f"l.{c}").alias(c) for c in position]
    order_parts.append(F.col(f"l.{LINE_UID}").alias("uid"))
    return joined.select(
        *[F.col(f"l.{c}").alias(c) for c in position],
        *[F.col(f"l.`{c}`").alias(f"raw_{c}" if c in LINEAGE else c) for c in user],
        F.col("m.batch_id").alias("batch_id"),
        F.col("m._ingestion_timestamp").alias("_ingestion_timestamp"),
        F.col("m.source_system").alias("_source_system"),
        F.col("m.file_name").alias("source_file"),
        F.lit("bronze").alias("layer"),
        F.struct(*order_parts).alias(ROW_ORDER),
    )


def user_columns(bronze: DataFrame) -> list[str]:
    """User columns of a Bronze table: everything that is not position, lineage or hidden."""
    return [c for c in bronze.columns if c not in POSITION and c not in LINEAGE and not c.startswith("_")]


def ingestion_summary(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per landed file: rows, column count and names, batch time, source system.

    Column counts include the four lineage columns a file gains on landing.
    Returns the per-file table and the per-batch totals (files, rows, columns).
    """
    names = user_columns(bronze) + ["_ingestion_timestamp", "_source_system", "source_file", "layer"]
    per_file = bronze.groupBy("file_id").agg(
        F.first("source_file", ignorenulls=True).alias("file_name"),
        F.first("batch_id", ignorenulls=True).alias("batch_id"),
        F.count(F.lit(1)).alias("rows_ingested"),
        F.first("_ingestion_timestamp", ignorenulls=True).alias("ingestion_timestamp"),
        F.first("_source_system", ignorenulls=True).alias("source_system"),
    )
    per_file = per_file.select(
        "file_id",
        "file_name",
        "batch_id",
        "rows_ingested",
        F.lit(len(names)).cast("int").alias("columns_ingested"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
        "ingestion_timestamp",
        "source_system",
    )
    return per_file, batch_totals(per_file)


def batch_totals(per_file: DataFrame) -> DataFrame:
    """Files, rows and columns of each batch, from the summary of its files."""
    return per_file.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files_ingested"),
        F.sum("rows_ingested").alias("rows_ingested"),
        F.sum("columns_ingested").alias("columns_ingested"),
    )


def _common_type(types):
    """The type a column takes in a union: one type stays, mixed numbers become double, anything else text."""
    from pyspark.sql.types import DoubleType, NumericType, StringType

    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return next(iter(distinct.values()))
    if all(isinstance(t, NumericType) for t in distinct.values()):
        return DoubleType()
    return StringType()


def stack_by_name(tables: list[DataFrame]) -> list[DataFrame]:
    """The tables with the same columns in order of first appearance; a column that one lacks is null there.

    Names that differ only in case are one column, called as it first appears. A column typed
    differently is aligned first (mixed numbers to double, other conflicts to text), because Spark
    would otherwise pick one type and fail at run time.
    """
    names: dict[str, str] = {}
    types: dict[str, list] = {}
    for df in tables:
        for f in df.schema.fields:
            names.setdefault(f.name.lower(), f.name)
            types.setdefault(f.name.lower(), []).append(f.dataType)
    target = {key: _common_type(ts) for key, ts in types.items()}
    aligned = []
    for df in tables:
        own = {c.lower(): F.col(f"`{c}`") for c in df.columns}
        aligned.append(df.select(*[own.get(key, F.lit(None)).cast(target[key]).alias(name) for key, name in names.items()]))
    return aligned


def union_sources(sources: list[tuple[str, DataFrame]], batch_time: str, source_system: str = "uploaded_files",
                  spark: SparkSession | None = None) -> DataFrame:
    """Stamp several named sources with lineage and stack them by column name (see :func:`stack_by_name`).

    A column named like a lineage column is kept as ``raw_<name>``. ``batch_time`` is the one batch
    time string shared by all sources. Without sources the table is empty and has the lineage columns only.
    """
    stamp = {"_ingestion_timestamp": batch_time, "_source_system": source_system, "source_file": None, "layer": "bronze"}
    if not sources:
        spark = spark or SparkSession.active()
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in stamp))
    renamed = [df.withColumnsRenamed({c: f"raw_{c}" for c in df.columns if c.lower() in {*stamp, ROW_ORDER}}) for _, df in sources]
    stamped = []
    for position, ((name, _), df) in enumerate(zip(sources, stack_by_name(renamed), strict=True)):
        order = F.struct(F.lit(position).alias("source"), F.monotonically_increasing_id().alias("i"))
        stamped.append(df.select("*", *[F.lit(v or name).alias(c) for c, v in stamp.items()], order.alias(ROW_ORDER)))
    return functools.reduce(DataFrame.unionByName, stamped)
