"""Jobs of the landing, cleaning and modelling layers over the sales uploads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.functions.dates import parse_timestamp
from refinery.functions.numbers import parse_number
from refinery.functions.rules import email_ok, phone_ok
from refinery.functions.text import normalize_text
from refinery.jobs import common
from refinery.jobs.common import BRONZE_COLUMNS, SILVER_COLUMNS
from refinery.operators.clean import impute_report, quality_summary
from refinery.operators.landing import ingestion_summary as summarize_ingestion, land
from refinery.operators.model import (
    FACT_COLUMNS, daily_metrics as build_daily, dim_entities as build_dim, entity_lifetime_value as build_ltv,
    entity_summary as build_summary, gold_kpis as build_kpis,
)
from refinery.plans.medallion import clock_column, layer_counts, run_bronze, run_clock, run_gold, run_silver
from refinery.session import fresh_folder
from refinery.sinks import write_parquet
from refinery.sources.tables import read_lines


# ---- Bronze ---------------------------------------------------------------------------------

def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every sales line with lineage; writes per-file/per-batch Bronze and the ingestion summary."""
    out = fresh_folder(spark, "bronze_landing")
    upl = common.uploads(spark, root)
    res = run_bronze(spark, read_lines(spark, root, "receipts"), upl, out)
    return res.bronze.select(*BRONZE_COLUMNS)


def ingestion_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per landed sales file: rows, columns, column names, batch time, source system.

    The totals of each batch are written to ``batch_totals`` below ``out`` (a fresh folder if not given).
    """
    files, batches = summarize_ingestion(common.bronze(spark, root))
    write_parquet(batches, os.path.join(out or fresh_folder(spark, "ingestion_summary"), "batch_totals"))
    return files


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """First five lines of every sales file in line order (repeated lines take one position each)."""
    from refinery.operators.reports import preview

    lines = read_lines(spark, root, "receipts")
    ordered = lines.withColumn("_o", F.struct("row_no", "_line_uid"))
    out = preview(ordered, 5, by="file_id", order="_o")
    return out.select("file_id", "position", "row_no", *common.USER_COLUMNS)


# ---- Silver steps ---------------------------------------------------------------------------

def _keyed(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows whose sale, store and product keys are all present."""
    b = common.bronze(spark, root)
    return b.filter(F.col("sale_id").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows with complete keys, unchanged."""
    return _keyed(spark, root).select(*BRONZE_COLUMNS)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Quantity filled with the batch's exact median where missing, with an ``imputed`` flag."""
    rep = impute_report(common.cleaned(spark, root), "quantity")
    return rep.select("file_id", "row_no", "batch_id", F.col("_filled").alias("quantity"), "imputed")


def normalize_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The name column normalized: null to '', trimmed of Unicode white space, lower-cased."""
    k = _keyed(spark, root)
    return k.select("file_id", "row_no", F.col("name").alias("raw_name"), normalize_text(F.col("name")).alias("name"))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Amount text parsed as a number; anything but a plain number becomes null."""
    k = _keyed(spark, root)
    return k.select("file_id", "row_no", F.col("amount").alias("raw_amount"), parse_number(F.col("amount")).alias("amount"))


def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Sale date text parsed per value from the accepted shapes; anything else becomes null."""
    k = _keyed(spark, root)
    return k.select("file_id", "row_no", F.col("sale_date").alias("raw_sale_date"), parse_timestamp(F.col("sale_date")).alias("sale_date"))


def rule_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Negative amounts flagged; null and zero pass."""
    k = _keyed(spark, root).select("file_id", "row_no", parse_number(F.col("amount")).alias("amount"))
    return k.select("file_id", "row_no", "amount", F.coalesce(F.col("amount") < 0, F.lit(False)).alias("negative"))


def rule_phone(spark: SparkSession, root: str) -> DataFrame:
    """Phone shape check; null and exactly empty pass."""
    k = _keyed(spark, root)
    return k.select("file_id", "row_no", "phone", phone_ok(F.col("phone")).alias("phone_valid"))


def rule_email(spark: SparkSession, root: str) -> DataFrame:
    """E-mail shape check; null and exactly empty pass."""
    k = _keyed(spark, root)
    return k.select("file_id", "row_no", "email", email_ok(F.col("email")).alias("email_valid"))


def rule_date(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in report: sale date values that are present but unparseable (reports only)."""
    k = _keyed(spark, root)
    s = F.col("sale_date")
    ok = s.isNull() | (s == "") | parse_timestamp(s).isNotNull()
    return k.select("file_id", "row_no", "sale_date", ok.alias("date_valid"))


def quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Validity flag and ordered reasons of every row with complete keys, before deduplication."""
    res = common.cleaned(spark, root)
    return res.flagged.select("file_id", "row_no", "batch_id", "is_valid_record", "error_reason")


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One row per (batch, keys, validity): the kept line and how many copies were dropped."""
    g = common.cleaned(spark, root).groups
    return g.select(
        "batch_id", "sale_id", "store_id", "product_id", "is_valid_record",
        F.col("_first.file_id").alias("file_id"), F.col("_first.row_no").alias("row_no"), "duplicates",
    )


def quality_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: Silver totals, valid share and the distinct reason lists of invalid rows."""
    s = common.silver(spark, root)
    return quality_summary(s, clock_column(run_clock()))


def silver_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Clean every batch into Silver; writes Silver, valid, invalid, rejected rows and the report."""
    out = fresh_folder(spark, "silver_cleaning")
    upl = common.uploads(spark, root)
    b = land(read_lines(spark, root, "receipts"), upl)
    res = run_silver(spark, b, out, run_clock(), batch_bound=common.batch_bound(upl), keys=common.SALES_KEYS)
    return res.silver.select(*SILVER_COLUMNS)


REJECTED_COLUMNS = [
    "file_id", "row_no", "sale_id", "name", "amount", "quantity", "sale_date", "phone", "email",
    "store_id", "product_id", "status", "note", "batch_id", "source_file", "reject_reason",
]


def silver_rejected_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every Bronze row Silver drops, unchanged, with the reason (null key or duplicate).

    They are written to ``rejected`` below ``out``, the folder of the Silver outputs (a fresh one if not given).
    """
    path = os.path.join(out or fresh_folder(spark, "silver_cleaning"), "rejected")
    write_parquet(common.cleaned(spark, root).rejected.select(*REJECTED_COLUMNS), path)
    return spark.read.parquet(path)


def reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per individual quality reason, and how many of them are valid."""
    s = common.silver(spark, root)
    single = s.select(F.explode(F.split(F.col("error_reason"), "; ")).alias("reason"), "is_valid_record")
    return (
        single.filter(F.col("reason") != "")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_valid_record").alias("valid_rows"))
    )


def quality_by_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Per sales file: lines landed, dropped for null keys or as duplicates, kept, valid, invalid."""
    res = common.cleaned(spark, root)
    b = common.bronze(spark, root)
    files = b.groupBy("file_id").agg(
        F.first("source_file", ignorenulls=True).alias("file_name"),
        F.first("batch_id", ignorenulls=True).alias("batch_id"),
        F.count(F.lit(1)).alias("bronze_rows"),
    )
    rej = res.rejected.groupBy("file_id").agg(
        F.count_if(F.col("reject_reason").startswith("NULL in primary key")).alias("null_key_rows"),
        F.count_if(F.col("reject_reason") == "Duplicate record").alias("duplicate_rows"),
    )
    sil = res.silver.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if("is_valid_record").alias("valid_rows"),
        F.count_if(~F.col("is_valid_record")).alias("invalid_rows"),
    )
    out = files.join(rej, "file_id", "left").join(sil, "file_id", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).alias(c)

    return out.select("file_id", "file_name", "batch_id", "bronze_rows", z("null_key_rows"), z("duplicate_rows"),
                      z("silver_rows"), z("valid_rows"), z("invalid_rows"))


# ---- Gold -----------------------------------------------------------------------------------

def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every Silver row projected onto the sales fact with a stable transaction id."""
    return common.fact(spark, root).select(*FACT_COLUMNS)


def dim_entities(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer entity with hashed key, acquisition date and ingestion span."""
    return build_dim(common.silver(spark, root), entity="name")


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily active customers, revenue, counts, mean and a seven-row moving mean."""
    return build_daily(common.fact(spark, root))


def entity_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: transactions, lifetime value, mean, dates, tenure and a 10% acquisition cost."""
    return build_ltv(common.fact(spark, root))


def entity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: revenue, count, mean, first and last dates, valid share, run time."""
    return build_summary(common.fact(spark, root), clock_column(run_clock()))


def gold_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures over the entity summary."""
    t = clock_column(run_clock())
    return build_kpis(build_summary(common.fact(spark, root), t), t)


def gold_modeling(spark: SparkSession, root: str) -> DataFrame:
    """Build and write all Gold tables from Silver; returns the written entity summary."""
    out = fresh_folder(spark, "gold_modeling")
    tables = run_gold(spark, common.silver(spark, root), out, run_clock(), entity="name", date="sale_date", amount="amount")
    return tables.summary


def all_layers_batch_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land, clean and model every batch in one job, writing each layer below ``out``; row counts per batch.

    Without ``out`` the layers go to a fresh folder.
    """
    out = out or fresh_folder(spark, "all_layers")
    t = run_clock()
    upl = common.uploads(spark, root)
    b = run_bronze(spark, read_lines(spark, root, "receipts"), upl, os.path.join(out, "bronze_layer"))
    s = run_silver(spark, b.landed, os.path.join(out, "silver_layer"), t,
                   batch_bound=common.batch_bound(upl), keys=common.SALES_KEYS)
    g = run_gold(spark, s.silver, os.path.join(out, "gold_layer"), t, entity="name", date="sale_date", amount="amount")
    return layer_counts(b.files.filter(F.col("batch_id").isNotNull()), s.silver, s.rejected, g.fact)
