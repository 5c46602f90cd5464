"""Reference data: the product catalog and its history, member profiles, store and list cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from refinery.functions.dates import parse_date
from refinery.functions.rules import email_ok, phone_ok
from refinery.functions.text import normalize_text, strip_unicode
from refinery.jobs import common
from refinery.operators import roles
from refinery.operators.clean import clean
from refinery.operators.landing import land
from refinery.plans.medallion import run_clock, run_silver
from refinery.session import fresh_folder
from refinery.sources.tables import read_lines, read_table

VERSION_COLUMNS = ["product_name", "category", "price", "cost", "updated_at"]


def _feed_with_upload_time(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "product_feed")
    upl = common.uploads(spark, root).select("file_id", "uploaded_at")
    return feed.join(upl, "file_id", "left")


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per product: its latest version, ties broken by the later upload, then line.

    ``max_by`` is a partial aggregate, so applying the whole feed at once gives
    the same table as applying it file by file as upserts in upload order.
    """
    feed = _feed_with_upload_time(spark, root)
    order = F.struct("updated_at", "uploaded_at", "file_id", "row_no")
    value = F.struct(*VERSION_COLUMNS, "file_id", "row_no")
    agg = feed.groupBy("product_id").agg(
        F.max_by(value, order).alias("_v"),
        F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("versions"),
    )
    return agg.select("product_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS + ["file_id", "row_no"]], "versions")


def product_catalog_current(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the product feed into a current catalog, one row per product."""
    return current_catalog(spark, root)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each product with validity intervals (valid_to = next version's time)."""
    feed = _feed_with_upload_time(spark, root)
    per_time = feed.groupBy("product_id", "updated_at").agg(
        F.max_by(F.struct(*VERSION_COLUMNS), F.struct("uploaded_at", "file_id", "row_no")).alias("_v")
    )
    w = Window.partitionBy("product_id").orderBy("updated_at")
    out = per_time.select(
        "product_id",
        *[F.col(f"_v.{c}").alias(c) for c in ["product_name", "category", "price", "cost"]],
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def member_current_profile(spark: SparkSession, root: str) -> DataFrame:
    """One current profile per member: the line of the latest-uploaded list, cleaned."""
    members = read_table(spark, root, "members")
    upl = common.uploads(spark, root).select("file_id", "uploaded_at")
    m = members.join(upl, "file_id", "left")
    agg = m.groupBy("member_id").agg(
        F.max_by(F.struct("name", "email", "phone", "tier", "signup_date", "file_id"),
                 F.struct("uploaded_at", "file_id", "row_no")).alias("_v"),
        F.count_distinct("file_id").alias("lists"),
    )
    return agg.select(
        "member_id",
        normalize_text(F.col("_v.name")).alias("name"),
        F.col("_v.email").alias("email"),
        F.col("_v.phone").alias("phone"),
        F.lower(strip_unicode(F.col("_v.tier"))).alias("tier"),
        parse_date(F.col("_v.signup_date")).alias("signup_date"),
        F.col("_v.file_id").alias("file_id"),
        "lists",
    )


def member_contact_validation(spark: SparkSession, root: str) -> DataFrame:
    """Phone and e-mail rule failures per uploaded customer list."""
    m = read_table(spark, root, "members")
    bad_phone = ~phone_ok(F.col("phone"))
    bad_email = ~email_ok(F.col("email"))
    return m.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad_phone).alias("invalid_phone"),
        F.count_if(bad_email).alias("invalid_email"),
        F.count_if(bad_phone | bad_email).alias("invalid_any"),
    )


MEMBER_SILVER = [
    "file_id", "row_no", "member_id", "name", "email", "phone", "signup_date", "tier", "batch_id",
    "_ingestion_timestamp", "_source_system", "source_file", "is_valid_record", "error_reason", "status", "layer",
]
PRODUCT_SILVER = [
    "file_id", "row_no", "product_id", "product_name", "category", "price", "cost", "updated_at", "batch_id",
    "_ingestion_timestamp", "source_file", "is_valid_record", "error_reason", "status", "layer",
]
OUTLET_SILVER = [
    "store_id", "store_name", "city", "phone", "email", "opened_date", "file_id",
    "is_valid_record", "error_reason", "status", "layer",
]


def members_silver_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The generic landing and cleaning rules over uploaded customer lists; writes the Silver outputs."""
    upl = common.uploads(spark, root)
    bronze = land(read_lines(spark, root, "members"), upl)
    res = run_silver(spark, bronze, fresh_folder(spark, "members_silver"), run_clock(),
                     batch_bound=common.batch_bound(upl), keys=["member_id"])
    return res.silver.select(*MEMBER_SILVER)


def products_silver_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The generic cleaning rules over the product feed; writes Silver and rejected rows."""
    upl = common.uploads(spark, root)
    bronze = land(read_lines(spark, root, "product_feed"), upl)
    res = run_silver(spark, bronze, fresh_folder(spark, "products_silver"), run_clock(),
                     batch_bound=common.batch_bound(upl), keys=["product_id"])
    return res.silver.select(*PRODUCT_SILVER)


def outlets_silver_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The generic cleaning rules over the store list: names, opening dates, contact checks."""
    upl = common.uploads(spark, root)
    bronze = land(read_lines(spark, root, "outlets"), upl, position=["file_id"])
    res = clean(bronze, keys=["store_id"], batch_bound=common.batch_bound(upl))
    return res.silver.select(*OUTLET_SILVER)


ROLE_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("key_columns", ArrayType(StringType())),
    StructField("entity_column", StringType()),
    StructField("date_column", StringType()),
    StructField("amount_column", StringType()),
])


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded table: the key columns and the entity, date and amount roles the naming rules pick."""
    rows = []
    for name in ["receipts", "members", "product_feed", "outlets"]:
        schema = read_table(spark, root, name).schema
        r = roles.bind_roles(schema)
        rows.append((name, r.keys, r.entity, r.date, r.amount))
    return spark.createDataFrame(rows, ROLE_SCHEMA)
