"""Gold modelling: sales fact, entity dimension, daily metrics, lifetime value, entity summary.

The fact is one row per Silver row, invalid rows included, so quality scores can
be computed downstream. Every other table is an aggregate of the fact or of
Silver; grouping uses partial (map-side) aggregation, so a hot entity such as an
anonymous walk-in customer never ships its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from refinery.functions.ids import entity_text, hashed_id
from refinery.operators import roles
from refinery.operators.clean import REASON, VALID
from refinery.operators.landing import ROW_ORDER

FACT_COLUMNS = [
    "transaction_id", "entity_id", "transaction_date", "transaction_amount",
    "is_valid_record", "quality_flag", "ingestion_timestamp", "source_file",
]


def fact_transactions(
    silver: DataFrame,
    entity: str | None = None,
    date: str | None = None,
    amount: str | None = None,
    identity: list[str] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Project every Silver row onto the sales fact.

    ``transaction_id`` hashes the row's identity, by default its deduplication
    key (batch, id keys, validity), which is unique per Silver row and stable
    across runs. Without id keys the identity is the batch time and upload
    order; without those, the row's content and its number among equal rows.
    Entity falls back to 'UNKNOWN' when null; a missing date role falls back to
    the batch date; a missing amount role counts each row as 1; a null amount is 0.
    Price is never multiplied by quantity. ``carry`` appends Silver columns as
    hidden ``_<name>`` lineage columns (for example the batch).
    """
    schema = silver.schema
    r = roles.bind_roles(schema, entity, date, amount)
    cols = silver.columns
    if identity is None:
        id_keys = [c for c in r.keys if "id" in c.lower()]
        if id_keys:
            identity = (["batch_id"] if "batch_id" in cols else []) + id_keys + [VALID]
        elif ROW_ORDER in cols:
            identity = [c for c in ["_ingestion_timestamp", ROW_ORDER] if c in cols]
        else:
            equal = Window.partitionBy(F.xxhash64(*cols), *cols).orderBy(F.lit(1))
            silver = silver.withColumn("_occurrence", F.row_number().over(equal))
            identity = [*cols, "_occurrence"]
    ent = entity_text(F.col(r.entity), schema[r.entity].dataType) if r.entity else F.lit(None).cast("string")
    if r.date:
        day = F.to_date(F.col(r.date))
    elif "_ingestion_timestamp" in cols:
        day = F.substring("_ingestion_timestamp", 1, 10).try_cast("date")
    else:
        day = F.lit(None).cast("date")
    amt = F.coalesce(F.col(r.amount).cast("double"), F.lit(0.0)) if r.amount else F.lit(1.0)

    def col_or(name: str, default) -> Column:
        return F.col(name) if name in cols else F.lit(default)

    if VALID not in cols and VALID in identity:
        identity = [c for c in identity if c != VALID]
    return silver.select(
        hashed_id("TXN_", *[F.col(c) for c in identity]).alias("transaction_id"),
        F.coalesce(ent, F.lit("UNKNOWN")).alias("entity_id"),
        day.alias("transaction_date"),
        amt.alias("transaction_amount"),
        col_or(VALID, True).cast("boolean").alias("is_valid_record"),
        col_or(REASON, "").cast("string").alias("quality_flag"),
        col_or("_ingestion_timestamp", None).cast("string").alias("ingestion_timestamp"),
        col_or("source_file", "unknown").cast("string").alias("source_file"),
        *[F.col(c).alias(f"_{c}") for c in carry or []],
    )


def dim_entities(silver: DataFrame, entity: str | None = None) -> DataFrame:
    """One row per non-null entity: hashed key, name, acquisition date, rows, first and last ingestion."""
    r = roles.bind_roles(silver.schema, entity=entity)
    ent = entity_text(F.col(r.entity), silver.schema[r.entity].dataType)
    agg = (
        silver.select(ent.alias("entity_id"), F.col("_ingestion_timestamp").cast("string").alias("_ts"))
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("total_records"), F.min("_ts").alias("first_seen"), F.max("_ts").alias("last_seen"))
    )
    return agg.select(
        "entity_id",
        hashed_id("ENT_", F.col("entity_id")).alias("entity_key"),
        F.col("entity_id").alias("entity_name"),
        F.substring("first_seen", 1, 10).try_cast("date").alias("entity_acquisition_date"),
        "total_records",
        "first_seen",
        "last_seen",
    )


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Per non-null date: active entities, revenue, transactions, valid ones, mean, 7-row moving mean.

    The moving mean covers this row and the six preceding *rows* in date order;
    calendar gaps are not filled. The window has no partition key, which is safe
    because the input is already one row per calendar day.
    """
    daily = (
        fact.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.col("transaction_date").alias("metric_date"))
        .agg(
            F.count_distinct("entity_id").alias("daily_active_entities"),
            F.sum("transaction_amount").alias("daily_revenue"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if("is_valid_record").alias("valid_records"),
        )
    )
    w = Window.orderBy("metric_date").rowsBetween(-6, 0)
    return daily.select(
        "metric_date",
        "daily_active_entities",
        "daily_revenue",
        "transaction_count",
        "valid_records",
        F.coalesce(F.try_divide("daily_revenue", "transaction_count"), F.lit(0.0)).alias("average_transaction_value"),
        F.avg("daily_revenue").over(w).alias("daily_revenue_7day_avg"),
    )


def _entity_aggregates(fact: DataFrame) -> DataFrame:
    return fact.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("transaction_amount").alias("_sum"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
        F.count_if("is_valid_record").alias("_valid"),
    )


def entity_lifetime_value(fact: DataFrame, acquisition_rate: float = 0.1) -> DataFrame:
    """Per entity: transactions, lifetime value, mean, first/last date, tenure days, acquisition cost."""
    a = _entity_aggregates(fact)
    return a.select(
        "entity_id",
        F.col("_n").alias("total_transactions"),
        F.col("_sum").alias("entity_lifetime_value"),
        (F.col("_sum") / F.col("_n")).alias("average_transaction_value"),
        F.col("_first").alias("first_transaction_date"),
        F.col("_last").alias("last_transaction_date"),
        F.coalesce(F.datediff("_last", "_first"), F.lit(0)).alias("entity_tenure_days"),
        (F.col("_sum") * F.lit(acquisition_rate)).alias("entity_acquisition_cost"),
    )


def entity_summary(fact: DataFrame, run_time: Column) -> DataFrame:
    """Per entity: revenue, count, mean, first/last transaction date, valid share, layer, run time."""
    a = _entity_aggregates(fact)
    return a.select(
        "entity_id",
        F.col("_sum").alias("Total_Revenue"),
        F.col("_n").alias("Transaction_Count"),
        (F.col("_sum") / F.col("_n")).alias("Average_Transaction"),
        F.col("_first").alias("First_Seen"),
        F.col("_last").alias("Last_Seen"),
        (F.col("_valid") / F.col("_n")).alias("Quality_Score"),
        F.lit("gold").alias("layer"),
        run_time.alias("timestamp"),
    )


def gold_kpis(summary: DataFrame, run_time: Column) -> DataFrame:
    """Headline figures over the entity summary; both averages are unweighted means of entity values."""
    return summary.agg(
        F.count(F.lit(1)).alias("Total_Entities"),
        F.coalesce(F.sum("Total_Revenue"), F.lit(0.0)).alias("Total_Revenue"),
        F.coalesce(F.avg("Average_Transaction"), F.lit(0.0)).alias("Average_Transaction"),
        F.coalesce(F.sum("Transaction_Count"), F.lit(0)).cast("bigint").alias("Total_Transactions"),
        F.coalesce(F.avg("Quality_Score"), F.lit(0.0)).alias("Average_Quality_Score"),
    ).select(run_time.alias("Export_Timestamp"), "*")
