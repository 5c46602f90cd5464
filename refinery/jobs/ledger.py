"""Jobs that publish sales for other tools: the ledger of current sales, the revenue bridge and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from refinery.functions.ids import hashed_id
from refinery.functions.text import strip_unicode
from refinery.jobs import common
from refinery.jobs.catalog import outlets_silver_cleaning, product_catalog_current
from refinery.operators.model import dim_entities
from refinery.plans.ledger import latest_first, merge_batches
from refinery.plans.star import calendar, date_key, known_key, publish, with_unknown
from refinery.session import fresh_folder

LEDGER_COLUMNS = [
    *common.SALES_KEYS, "batch_id", "file_id", "row_no", "name", "amount", "quantity", "sale_date",
    "raw_status", "is_valid_record", "error_reason", "versions",
]


def sales_current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per sale as it stands now, over all upload batches, with how many versions of it there are.

    All batches but the latest are loaded together, then the latest is merged as each new one will be.
    """
    silver = common.silver(spark, root).select(*[c for c in LEDGER_COLUMNS if c != "versions"], "_ingestion_timestamp")
    path, table = fresh_folder(spark, "ledger-silver"), fresh_folder(spark, "ledger")
    silver.write.parquet(path)
    silver = spark.read.parquet(path)
    last = silver.agg(F.max(F.struct("_ingestion_timestamp", "batch_id"))["batch_id"].alias("last")).first()["last"]
    is_last = F.col("batch_id").eqNullSafe(F.lit(last))
    merge_batches(spark, silver.filter(~is_last), table, common.SALES_KEYS)
    return merge_batches(spark, silver.filter(is_last), table, common.SALES_KEYS).select(*LEDGER_COLUMNS)


def monthly_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how reported revenue shrinks to net revenue: repeated, invalid and reversed sales, each row in one class."""
    silver = common.silver(spark, root).select(*common.SALES_KEYS, "batch_id", "_ingestion_timestamp", "is_valid_record", "raw_status", "sale_date", "amount")
    status = F.lower(strip_unicode(F.coalesce("raw_status", F.lit(""))))
    kind = (F.when(F.row_number().over(latest_first(common.SALES_KEYS)) > 1, "repeated").when(~F.col("is_valid_record"), "invalid")
            .when(status.isin("returned", "cancelled"), "reversed").otherwise("net"))
    amount = F.coalesce("amount", F.lit(0.0))
    of = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, amount)), F.lit(0.0)).alias(f"{k}_revenue")
    return silver.withColumn("kind", kind).groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.sum(amount).alias("gross_revenue"), *map(of, ("repeated", "invalid", "reversed", "net")),
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("kind") == "net").alias("net_transactions"))


def sales_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales as a fact table with date, customer, product and store dimensions below ``out``, all keys checked.

    Returns the fact, one row per Silver row. Without ``out`` the tables go to a fresh folder.
    """
    path = fresh_folder(spark, "star-silver")
    common.silver(spark, root).select(
        "batch_id", *common.SALES_KEYS, "is_valid_record", "name", "sale_date", "amount", "_ingestion_timestamp").write.parquet(path)
    silver = spark.read.parquet(path)
    customers = dim_entities(silver, entity="name").withColumnRenamed("entity_key", "customer_key")
    products = product_catalog_current(spark, root).withColumn("product_key", F.col("product_id").cast("string"))
    stores = outlets_silver_cleaning(spark, root).withColumn("store_key", F.col("store_id").cast("string"))
    stores = stores.filter("store_key is not null").dropDuplicates(["store_key"])
    keyed = known_key(known_key(silver, "product_id", products, "product_id", "product_key"), "store_id", stores, "store_id", "store_key")
    fact = keyed.select(
        "batch_id", *common.SALES_KEYS, "is_valid_record", date_key(F.to_date("sale_date")).alias("date_key"),
        hashed_id("ENT_", F.col("name")).alias("customer_key"), "product_key", "store_key", F.coalesce("amount", F.lit(0.0)).alias("amount"))
    return publish(spark, fact, {
        "dates": (with_unknown(calendar(silver.select(F.to_date("sale_date").alias("day")), "day"), "date_key"), "date_key"),
        "customers": (customers, "customer_key"),
        "products": (with_unknown(products, "product_key"), "product_key"),
        "stores": (with_unknown(stores, "store_key"), "store_key"),
    }, out or fresh_folder(spark, "star"))
