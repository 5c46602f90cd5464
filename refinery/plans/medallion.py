"""The three stages as jobs that write their layer and hand the written data on.

Each stage writes its outputs once and continues from what it wrote, which
cuts lineage (a lost executor recomputes from the written layer, not from the
raw uploads) and avoids recomputing a shared table for several outputs. Bronze is
the exception: it has a file for every upload, which takes far longer to open than
to land the lines again, so Silver may start from the landed lines.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from refinery.operators.clean import SilverResult, clean, quality_summary
from refinery.operators.landing import batch_totals, ingestion_summary, land
from refinery.operators.model import (
    daily_metrics, dim_entities, entity_lifetime_value, entity_summary, fact_transactions, gold_kpis,
)
from refinery.operators import roles
from refinery.sinks import write_parquet


def run_clock() -> dt.datetime:
    """One UTC clock reading per run, shared by every table the run stamps."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=dt.timezone.utc)


def clock_column(t: dt.datetime) -> Column:
    return F.lit(t).cast("timestamp")


def _reread(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


#: Upload files whose lines one task writes at most on average, so that it needn't be split and leave several parts of each.
FILES_A_TASK = 32


@dataclass
class BronzeOutputs:
    landed: DataFrame  #: Bronze rows, landed again from the uploaded lines
    files: DataFrame
    batches: DataFrame
    paths: dict

    @property
    def bronze(self) -> DataFrame:
        """The rows as written. Each use lists all files of Bronze."""
        names = self.landed.columns
        return self.landed.sparkSession.read.schema(self.landed.schema).parquet(self.paths["bronze"]).select(*names)


def run_bronze(spark: SparkSession, lines: DataFrame, uploads: DataFrame, out: str) -> BronzeOutputs:
    """Land lines and write Bronze, partitioned by batch and file.

    ``bronze/batch_id=B/file_id=F`` is the dataset of one source file (paths
    carry the file id, so equal file names never overwrite each other) and
    ``bronze/batch_id=B`` the merged dataset of one batch. The per-file
    ingestion summary and per-batch totals are written beside it.
    """
    files = uploads.count()
    bronze = land(lines, uploads, manifest_rows=files)
    path = os.path.join(out, "bronze")
    ordered = bronze.withColumn("_file", F.col("file_id"))
    write_parquet(ordered, path, partition_by=["batch_id", "_file"], tasks=files // FILES_A_TASK)
    write_parquet(ingestion_summary(bronze)[0], os.path.join(out, "ingestion_summary"))
    files = _reread(spark, os.path.join(out, "ingestion_summary"))
    write_parquet(batch_totals(files), os.path.join(out, "ingestion_batches"))
    return BronzeOutputs(bronze, files,
                         _reread(spark, os.path.join(out, "ingestion_batches")),
                         {"bronze": path})


@dataclass
class SilverOutputs:
    silver: DataFrame
    rejected: DataFrame
    report: DataFrame
    result: SilverResult
    paths: dict


def run_silver(spark: SparkSession, bronze: DataFrame, out: str, run_time: dt.datetime,
               batch_bound: int | None = None, keys: list[str] | None = None) -> SilverOutputs:
    """Clean Bronze into Silver and write all rows, valid rows, invalid rows, rejects and the report.

    Valid and invalid rows are filtered from the written Silver table, and an
    empty set is not written.
    """
    result = clean(bronze, keys=keys, batch_bound=batch_bound, persist=True)
    paths = {k: os.path.join(out, k) for k in ["silver", "silver_valid", "silver_invalid", "silver_rejected", "quality_summary"]}
    write_parquet(result.silver, paths["silver"])
    silver = _reread(spark, paths["silver"])
    valid = silver.filter(F.col("is_valid_record"))
    invalid = silver.filter(~F.col("is_valid_record"))
    if not valid.isEmpty():
        write_parquet(valid, paths["silver_valid"])
    else:
        paths.pop("silver_valid")
    if not invalid.isEmpty():
        write_parquet(invalid, paths["silver_invalid"])
    else:
        paths.pop("silver_invalid")
    write_parquet(result.rejected, paths["silver_rejected"])
    result.release()
    batch = "batch_id" if "batch_id" in silver.columns else None
    write_parquet(quality_summary(silver, clock_column(run_time), batch), paths["quality_summary"])
    return SilverOutputs(silver, _reread(spark, paths["silver_rejected"]), _reread(spark, paths["quality_summary"]), result, paths)


@dataclass
class GoldTables:
    fact: DataFrame
    dim: DataFrame
    daily: DataFrame
    ltv: DataFrame
    summary: DataFrame
    kpis: DataFrame


def build_gold(silver: DataFrame, run_time: dt.datetime, entity: str | None = None,
               date: str | None = None, amount: str | None = None) -> GoldTables:
    """All Gold tables, lazily, from Silver rows."""
    fact = fact_transactions(silver, entity, date, amount)
    summary = entity_summary(fact, clock_column(run_time))
    return GoldTables(
        fact=fact,
        dim=dim_entities(silver, entity),
        daily=daily_metrics(fact),
        ltv=entity_lifetime_value(fact),
        summary=summary,
        kpis=gold_kpis(summary, clock_column(run_time)),
    )


GOLD_NAMES = {
    "fact": "fct_sales_transactions",
    "dim": "dim_entities",
    "daily": "mtr_daily_metrics",
    "ltv": "mtr_entity_lifetime_value",
    "summary": "gold_entity_summary",
    "kpis": "gold_kpis",
}


def run_gold(spark: SparkSession, silver: DataFrame, out: str, run_time: dt.datetime,
             entity: str | None = None, date: str | None = None, amount: str | None = None,
             mode: str = "errorifexists") -> GoldTables:
    """Build and write the Gold tables; the fact is written once and every aggregate reads it.

    With ``mode`` "overwrite" they replace those written before.
    """
    r = roles.bind_roles(silver.schema, entity, date, amount)
    fact_path = os.path.join(out, GOLD_NAMES["fact"])
    carry = (["batch_id"] if "batch_id" in silver.columns else []) + ([r.entity] if r.entity else [])
    write_parquet(fact_transactions(silver, r.entity, r.date, r.amount, carry=carry), fact_path, mode)
    fact = _reread(spark, fact_path)
    summary = entity_summary(fact, clock_column(run_time))
    # The dimension needs each row's entity and batch time, both on the written
    # fact; the carried raw entity tells a missing entity from a real one.
    known = fact.filter(F.col(f"_{r.entity}").isNotNull()) if r.entity else fact.limit(0)
    dim = dim_entities(known.select(F.col("entity_id").alias("_entity"), F.col("ingestion_timestamp").alias("_ingestion_timestamp")),
                       entity="_entity")
    tables = GoldTables(
        fact=fact,
        dim=dim,
        daily=daily_metrics(fact),
        ltv=entity_lifetime_value(fact),
        summary=summary,
        kpis=None,
    )
    written = {}
    for key in ["dim", "daily", "ltv", "summary"]:
        path = os.path.join(out, GOLD_NAMES[key])
        write_parquet(getattr(tables, key), path, mode)
        written[key] = _reread(spark, path)
    kpi_path = os.path.join(out, GOLD_NAMES["kpis"])
    write_parquet(gold_kpis(written["summary"], clock_column(run_time)), kpi_path, mode)
    return GoldTables(fact, written["dim"], written["daily"], written["ltv"], written["summary"], _reread(spark, kpi_path))


def layer_counts(files: DataFrame, silver: DataFrame, rejected: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Per batch: files, Bronze, rejected, Silver, valid and fact rows, ordered by batch time.

    ``files`` is the ingestion summary of the Bronze files.
    """
    b = files.groupBy("batch_id").agg(
        F.count("file_id").alias("files"),
        F.sum("rows_ingested").alias("bronze_rows"),
        F.min("ingestion_timestamp").alias("_t"),
    )
    r = rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected_rows"))
    s = silver.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if("is_valid_record").alias("valid_rows")
    )
    out = b.join(r, "batch_id", "left").join(s, "batch_id", "left")
    fact_rows = F.col("silver_rows") if fact is None else F.col("fact_rows")
    if fact is not None:
        f = fact.groupBy(F.col("_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("fact_rows"))
        out = out.join(f, "batch_id", "left")
    return out.select(
        "batch_id",
        "files",
        "bronze_rows",
        F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"),
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
        F.coalesce(fact_rows, F.lit(0)).alias("fact_rows"),
        "_t",
    ).orderBy("_t", "batch_id").drop("_t")
