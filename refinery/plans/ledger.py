"""A ledger of sales that counts a re-sent or corrected sale once.

Silver keeps a row for every batch that uploads a sale. The ledger keeps, for each sale key, the row
that holds now, and every row it replaced in a history table. Both tables are cut into buckets by key
hash, and merging a batch rewrites only the buckets that its rows are or were in. Which row holds
depends on the rows alone, not on when they were merged, so batches may come late, in any order, or again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec, functions as F
from pyspark.sql.types import IntegerType, StructType

from refinery.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast, null_safe_on
from refinery.session import fresh_folder
from refinery.sinks import replace_partitions

#: Folders that each of the two tables is cut into; more of them make a merge of few sales cheaper.
BUCKETS = 64
_BUCKET = "_bucket"
_TABLES = {"current": True, "history": False}


def _read(spark: SparkSession, table: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(table, name))


def latest_first(keys: list[str]) -> WindowSpec:
    """Orders the rows of a sale: the one that holds comes first. A key has two rows a batch at most."""
    return Window.partitionBy(*keys).orderBy(F.desc("is_valid_record"), F.desc_nulls_last("_ingestion_timestamp"), F.desc_nulls_last("batch_id"))


def merge_batches(spark: SparkSession, silver: DataFrame, table: str, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Merge the Silver rows of one or more whole batches into the ledger in folder ``table``; returns the current rows.

    ``silver`` has ``batch_id``, ``_ingestion_timestamp`` and ``is_valid_record``. Of a key's rows a
    valid one beats every invalid one, then the latest batch wins: by batch time, then by larger id;
    rows without a batch are earliest. ``versions`` counts all rows of the key. Rows that an earlier
    merge of the same batches left are taken out first, so a corrected batch replaces itself. The
    folder is created by the first merge, which fixes the columns and ``buckets``. ``silver`` is read
    several times, so it should be a stored table.
    """
    incoming = silver.withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    stored = StructType(incoming.drop(_BUCKET).schema.fields).add("versions", "long").add(_BUCKET, IntegerType())
    for name in _TABLES:
        spark.createDataFrame([], stored).write.mode("append").partitionBy(_BUCKET).parquet(os.path.join(table, name))
    current, history = (_read(spark, table, name, stored).withColumn("_current", F.lit(holds)) for name, holds in _TABLES.items())
    old = current.unionByName(history)

    batches = bounded_broadcast(incoming.select(F.col("batch_id").alias("_merged")).distinct())
    again = old["batch_id"].eqNullSafe(batches["_merged"])
    replaced = incoming.select(_BUCKET, *keys).unionByName(old.join(batches, again, "left_semi").select(_BUCKET, *keys))
    touched = replaced.select(_BUCKET).distinct()
    touched = spark.createDataFrame(touched.collect(), touched.schema)  # as many rows as there are buckets at most
    kept = old.join(F.broadcast(touched), _BUCKET, "left_semi").join(batches, again, "left_anti")

    # The other sales of a bucket are only copied, unless there are too many new rows to tell them apart without a shuffle.
    same = kept.limit(0)
    if replaced.count() <= BROADCAST_MAX_ROWS:
        sales = F.broadcast(replaced.select(*[F.col(k).alias(f"_sale_{k}") for k in keys]).distinct())
        changed = null_safe_on(kept, sales, [(k, f"_sale_{k}") for k in keys])
        kept, same = kept.join(sales, changed, "left_semi"), kept.join(sales, changed, "left_anti")

    # Sorted into ranges of buckets, all rows of a sale are in one task and few tasks have rows of one bucket.
    sale = [_BUCKET, *keys]
    merged = kept.drop("versions", "_current").unionByName(incoming).repartitionByRange(*sale).withColumns({
        "versions": F.count(F.lit(1)).over(Window.partitionBy(*sale)), "_current": F.row_number().over(latest_first(sale)) == 1}).unionByName(same)
    staged = fresh_folder(spark, "ledger-merge")
    merged.write.parquet(staged)
    merged = spark.read.parquet(staged)
    for name, current in _TABLES.items():
        rows = merged.filter(F.col("_current") == current).select(*stored.fieldNames())
        replace_partitions(rows, os.path.join(table, name), [_BUCKET], touched, gathered=True)
    return _read(spark, table, "current", stored).drop(_BUCKET)


def replaced_versions(spark: SparkSession, current: DataFrame, table: str) -> DataFrame:
    """The rows that others replaced, with the columns of ``current``, the result of a merge."""
    return _read(spark, table, "history", current.schema)
