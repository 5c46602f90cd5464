"""Sales analytics over the Silver and Gold layers: cohorts, scores, rhythms, rollups, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from refinery.functions.dates import parse_timestamp
from refinery.functions.joins import bounded_broadcast
from refinery.functions.numbers import clean_double, parse_number
from refinery.functions.rules import EMAIL_PATTERN
from refinery.functions.text import is_blank, normalize_text, strip_unicode
from refinery.jobs import common
from refinery.jobs.catalog import current_catalog
from refinery.operators.activity import missing_days
from refinery.operators.graph import connected_components
from refinery.operators.model import daily_metrics as build_daily, entity_summary as build_summary
from refinery.operators.ranking import quintile_score, value_ranks
from refinery.operators.sketches import heavy_hitters
from refinery.plans.medallion import clock_column, run_clock
from refinery.session import apply_job_settings
from refinery.sources.tables import read_table


def cohort_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers first seen in a month, how many buy in each later month."""
    f = common.fact(spark, root).filter(F.col("transaction_date").isNotNull())
    months = f.select("entity_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("entity_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "entity_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        "month_offset",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def entity_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5, higher is better) per customer."""
    f = common.fact(spark, root).filter(F.col("is_valid_record") & F.col("transaction_date").isNotNull())
    per = f.groupBy("entity_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("transaction_amount").alias("monetary"),
    ).checkpoint()
    stats = per.agg(F.max("_last").alias("ref"), F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        ref, n = dt.date(1970, 1, 1), 1
    else:
        ref, n = stats["ref"], stats["n"]
    per = per.withColumn("recency_days", F.datediff(F.lit(ref), F.col("_last")).cast("int"))
    measures = per.select(F.explode(F.array(
        F.struct(F.lit("r").alias("m"), (-F.col("recency_days")).cast("double").alias("v")),
        F.struct(F.lit("f").alias("m"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit("m").alias("m"), F.col("monetary").cast("double").alias("v")),
    )).alias("x")).select("x.m", "x.v")
    ranks = value_ranks(measures, "v", ascending=True, by="m")
    out = per
    for measure, key, alias in [("r", -F.col("recency_days"), "_rr"), ("f", F.col("frequency"), "_fr"),
                                ("m", F.col("monetary"), "_mr")]:
        r = ranks.filter(F.col("m") == measure).select(F.col("v").alias(f"{alias}_v"), F.col("rank").alias(alias))
        out = out.join(r, key.cast("double") == r[f"{alias}_v"])
    out = out.select(
        "entity_id", "recency_days", "frequency", "monetary",
        quintile_score("_rr", n).alias("r_score"),
        quintile_score("_fr", n).alias("f_score"),
        quintile_score("_mr", n).alias("m_score"),
    )
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def purchase_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with two or more purchase days: gaps in days between consecutive days.

    The window runs per customer over distinct purchase days only, so a
    customer's partition is bounded by the calendar, however many lines they have.
    """
    days = common.fact(spark, root, window=False).filter(F.col("transaction_date").isNotNull()).select(
        "entity_id", F.col("transaction_date").alias("day")
    ).distinct()
    w = Window.partitionBy("entity_id").orderBy("day")
    gaps = days.select("entity_id", "day", F.datediff("day", F.lag("day").over(w)).alias("gap"))
    return (
        gaps.groupBy("entity_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.max("gap").alias("max_gap_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("purchase_days") >= 2)
        .select(
            "entity_id",
            "purchase_days",
            (F.col("purchase_days") - 1).alias("gaps"),
            (F.datediff("last_day", "first_day") / (F.col("purchase_days") - 1)).alias("mean_gap_days"),
            F.col("max_gap_days").cast("int").alias("max_gap_days"),
            "first_day",
            "last_day",
        )
    )


def calendar_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue on a gap-free calendar with a true seven-calendar-day moving average.

    The calendar is generated with ``spark.range`` between the first and last
    metric date; its size is bounded by the date span, not by the data volume.
    """
    daily = build_daily(common.fact(spark, root)).select("metric_date", "daily_revenue", "transaction_count")
    span = daily.agg(F.min("metric_date").alias("lo"), F.max("metric_date").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "day date, revenue double, transactions bigint, revenue_7day_calendar double, has_data boolean")
    n = (span["hi"] - span["lo"]).days + 1
    cal = spark.range(n).select(F.col("id").alias("_i"), F.date_add(F.lit(span["lo"]), F.col("id").cast("int")).alias("day"))
    joined = cal.join(daily, cal["day"] == daily["metric_date"], "left")
    w = Window.orderBy("_i").rangeBetween(-6, 0)
    return joined.select(
        "day",
        F.coalesce("daily_revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transactions"),
        (F.sum(F.coalesce("daily_revenue", F.lit(0.0))).over(w) / F.least(F.lit(7), F.col("_i") + 1)).alias("revenue_7day_calendar"),
        F.col("metric_date").isNotNull().alias("has_data"),
    )


def _sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Dated Silver rows with amount (null as 0), month, store and the catalog category."""
    s = common.silver(spark, root).filter(F.col("sale_date").isNotNull())
    cat = current_catalog(spark, root).select(
        "product_id", F.lower(strip_unicode(F.col("category"))).alias("_cat")
    )
    cat = bounded_broadcast(cat)
    j = s.join(cat, "product_id", "left")
    category = F.when(F.col("_cat").isNull() | (F.col("_cat") == ""), F.lit("unknown")).otherwise(F.col("_cat"))
    return j.select(
        "store_id",
        category.alias("category"),
        F.date_format("sale_date", "yyyy-MM").alias("month"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        "is_valid_record",
    )


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, transactions and valid transactions per product category."""
    rows = _sales_by_category(spark, root)
    return rows.groupBy("category", "month").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_valid_record").alias("valid_transactions"),
    )


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by store, category and month with subtotals (ROLLUP) and a grand total; level 3..0."""
    rows = _sales_by_category(spark, root)
    agg = rows.rollup("store_id", "category", "month").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "store_id", "category", "month", "revenue", "transactions")


def name_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """How many raw spellings map to each normalized customer name."""
    r = read_table(spark, root, "receipts").select("name")
    return r.groupBy(normalize_text(F.col("name")).alias("normalized")).agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count_distinct("name") + F.max(F.col("name").isNull().cast("int"))).alias("variants"),
        F.count_if(F.col("name").isNull()).alias("null_lines"),
    )


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Valid sale amounts more than five median absolute deviations from their product's median."""
    s = common.silver(spark, root).filter(F.col("is_valid_record") & (F.col("amount") > 0))
    rows = s.select("file_id", "row_no", "batch_id", "product_id", "amount")
    med = rows.groupBy("product_id").agg(F.median("amount").alias("median"))
    dev = rows.join(med, "product_id").withColumn("_dev", F.abs(F.col("amount") - F.col("median")))
    mad = dev.groupBy("product_id").agg(F.median("_dev").alias("mad"))
    out = dev.join(mad, "product_id").filter((F.col("mad") > 0) & (F.col("_dev") > 5 * F.col("mad")))
    return out.select("file_id", "row_no", "batch_id", "product_id", "amount", "median", "mad",
                      (F.col("_dev") / F.col("mad")).alias("score"))


def store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, transactions and distinct customers per store, with its cleaned name."""
    s = common.silver(spark, root).filter(F.col("sale_date").isNotNull())
    agg = s.groupBy("store_id", F.to_date("sale_date").alias("sale_day")).agg(
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("name").alias("customers"),
    )
    outlets = bounded_broadcast(read_table(spark, root, "outlets").select(
        "store_id", F.lower(strip_unicode(F.col("store_name"))).alias("store_name")
    ))
    return agg.join(outlets, "store_id", "left").select("store_id", "sale_day", "store_name", "revenue", "transactions", "customers")


def store_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days without a single sales line of a store, which usually mean an upload that never came."""
    apply_job_settings(spark)
    lines = read_table(spark, root, "receipts").select("store_id", F.to_date(parse_timestamp(F.col("sale_date"))).alias("day"))
    stores = read_table(spark, root, "outlets").select("store_id", F.to_date(parse_timestamp(F.col("opened_date"))).alias("opened"))
    return missing_days(lines, stores, "store_id", "day", "opened")


def store_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of each store by revenue, with their current names.

    The per-store window runs after aggregation, over one row per product.
    """
    s = common.silver(spark, root)
    per = s.groupBy("store_id", "product_id").agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("revenue"))
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    top = per.select("*", F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= 3)
    names = bounded_broadcast(current_catalog(spark, root).select("product_id", "product_name"))
    return top.join(names, "product_id", "left").select("store_id", "rank", "product_id", "product_name", "revenue")


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Store and product ids used on sales lines but missing from the store list or product feed."""
    r = read_table(spark, root, "receipts").select("file_id", "store_id", "product_id")
    stores = bounded_broadcast(read_table(spark, root, "outlets").select(F.col("store_id").alias("id")).distinct())
    products = bounded_broadcast(read_table(spark, root, "product_feed").select(F.col("product_id").alias("id")).distinct())

    def orphans(kind: str, col: str, known: DataFrame) -> DataFrame:
        used = r.filter(F.col(col).isNotNull()).select(F.col(col).alias("id"), "file_id")
        return (
            used.join(known, "id", "left_anti")
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_id").alias("files"))
            .select(F.lit(kind).alias("kind"), "id", "lines", "files")
        )

    return orphans("store", "store_id", stores).unionByName(orphans("product", "product_id", products))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload batch: lines, dated lines, lines arriving over a week after their sale, longest delay."""
    b = common.bronze(spark, root)
    lag = F.datediff(F.to_date(F.col("_row_order.uploaded_at")), F.to_date(parse_timestamp(F.col("sale_date"))))
    rows = b.select("batch_id", lag.alias("lag"))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("lag").alias("dated_lines"),
        F.count_if(F.col("lag") > 7).alias("late_lines"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sales file and user column: lines, missing values and blank text values."""
    r = read_table(spark, root, "receipts")
    strings = {f.name for f in r.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in common.USER_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append((F.count_if(is_blank(F.col(c))) if c in strings else F.lit(0).cast("bigint")).alias(f"b_{c}"))
    per = r.groupBy("file_id").agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_values"), F.col(f"b_{c}").alias("blank_values"))
        for c in common.USER_COLUMNS
    ])
    return per.select("file_id", "lines", F.explode(cells).alias("c")).select(
        "file_id", "c.column_name", "lines", "c.null_values", "c.blank_values"
    )


def reupload_detection(spark: SparkSession, root: str) -> DataFrame:
    """Sales files whose distinct lines equal those of an earlier-uploaded file.

    Each file's set of distinct lines gets an order-independent fingerprint
    (line count and two sums of 64-bit line hashes). Files sharing a
    fingerprint are matched to the earliest of them, never to each other in
    pairs, and every match is then verified line by line. Only the lines of
    matched files are shuffled whole; of the others only their hashes are.
    """
    cols = ["row_no"] + common.USER_COLUMNS
    r = read_table(spark, root, "receipts")
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    hashes = r.select("file_id", F.xxhash64(*parts).alias("_h1"), F.hash(*parts).alias("_h2")).distinct()
    prints = hashes.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"),
    ).checkpoint()
    upl = common.uploads(spark, root).select("file_id", "file_name", "uploaded_at")
    files = prints.join(upl, "file_id", "left")
    first = files.groupBy("_n", "_s1", "_s2").agg(
        F.min(F.struct("uploaded_at", "file_id", "file_name")).alias("_orig")
    )
    cand = (
        files.join(first, ["_n", "_s1", "_s2"])
        .filter(F.col("file_id") != F.col("_orig.file_id"))
        .select("file_id", "file_name",
                F.col("_orig.file_id").alias("original_file_id"), F.col("_orig.file_name").alias("original_file_name"))
    ).checkpoint()
    # Each line of a matched file, and each of an original for every file matched to it.
    copies = cand.select("file_id", F.col("file_id").alias("_copy"), F.lit(1).alias("_side")).unionByName(
        cand.select(F.col("original_file_id").alias("file_id"), F.col("file_id").alias("_copy"), F.lit(2).alias("_side")))
    both = r.select("file_id", *cols).join(bounded_broadcast(copies), "file_id")
    sides = both.groupBy("_copy", *cols).agg(F.bit_or("_side").alias("_sides"))
    equal = sides.groupBy("_copy").agg(F.count(F.lit(1)).alias("lines"), F.min("_sides").alias("_least"), F.max("_sides").alias("_most"))
    return (
        bounded_broadcast(cand).join(equal.filter("_least = 3 and _most = 3"), F.col("file_id") == F.col("_copy"))
        .select("file_id", "file_name", "original_file_id", "original_file_name", "lines")
    )


def cross_batch_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales keys surviving in Silver in more than one batch, with the revenue counted twice."""
    s = common.silver(spark, root)
    amt = F.coalesce("amount", F.lit(0.0))
    earliest = F.struct("_ingestion_timestamp", "batch_id", (~F.col("is_valid_record")).alias("_inv"), "_row_order")
    agg = s.groupBy("sale_id", "store_id", "product_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(amt).alias("amount_total"),
        F.min_by(amt, earliest).alias("_first_amount"),
        F.count_distinct("amount").alias("distinct_amounts"),
    )
    return agg.filter(F.col("batches") > 1).select(
        "sale_id", "store_id", "product_id", "batches", "rows", "amount_total",
        (F.col("amount_total") - F.col("_first_amount")).alias("extra_amount"), "distinct_amounts",
    )


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per month: revenue known when the books closed (00:00 UTC on the 6th of the next month) and after."""
    f = common.fact(spark, root).filter(F.col("transaction_date").isNotNull())
    close = F.to_timestamp(F.date_add(F.add_months(F.trunc("transaction_date", "month"), 1), 5))
    seen = F.to_timestamp(F.col("ingestion_timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    known = F.coalesce(seen < close, F.lit(False))
    rows = f.select(F.date_format("transaction_date", "yyyy-MM").alias("month"), "transaction_amount", known.alias("_known"))
    agg = rows.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("transaction_amount"))), F.lit(0.0)).alias("revenue_at_close"),
        F.sum("transaction_amount").alias("revenue_final"),
        F.count_if(~F.col("_known")).alias("late_rows"),
    )
    return agg.select("month", "revenue_at_close", "revenue_final",
                      (F.col("revenue_final") - F.col("revenue_at_close")).alias("restated"), "late_rows")


def entity_resolution_components(spark: SparkSession, root: str) -> DataFrame:
    """Customer names linked through shared phone numbers or e-mail addresses, transitively."""
    r = read_table(spark, root, "receipts").select("name", "phone", "email")
    node = normalize_text(F.col("name"))
    named = r.select(node.alias("node"), "phone", "email").filter(~F.col("node").isin("", "walk-in customer"))
    digits = F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    mail = F.lower(strip_unicode(F.col("email")))
    keyed = named.select(
        "node",
        F.when(F.length(digits) == 10, F.concat(F.lit("p:"), digits)).alias("pk"),
        F.when(mail.isNotNull() & (mail != "") & mail.rlike(EMAIL_PATTERN), F.concat(F.lit("e:"), mail)).alias("ek"),
    )
    edges = keyed.select("node", F.explode(F.array("pk", "ek")).alias("key")).filter(F.col("key").isNotNull())
    comps = connected_components(named.select("node"), edges)
    return comps.select(F.col("node").alias("name"), "component", "component_size")


def member_sales_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's revenue summary with the current member profile matched by normalized name."""
    from refinery.jobs.catalog import member_current_profile

    summary = build_summary(common.fact(spark, root), clock_column(run_clock()))
    prof = member_current_profile(spark, root)
    by_name = prof.groupBy(F.col("name").alias("entity_id")).agg(
        F.count(F.lit(1)).alias("member_count"),
        F.min_by(F.struct("member_id", "tier", "signup_date"), F.col("member_id")).alias("_m"),
    )
    return summary.join(by_name, "entity_id", "left").select(
        "entity_id", "Total_Revenue", "Transaction_Count",
        F.coalesce("member_count", F.lit(0)).alias("member_count"),
        F.col("_m.member_id").alias("member_id"), F.col("_m.tier").alias("tier"), F.col("_m.signup_date").alias("signup_date"),
    )


# ---- Estimates for very large tables -----------------------------------------------------------

def approx_daily_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Daily active customers estimated with HyperLogLog++ (about 1% relative error)."""
    f = common.fact(spark, root).filter(F.col("transaction_date").isNotNull())
    return f.groupBy(F.col("transaction_date").alias("metric_date")).agg(
        F.greatest(F.approx_count_distinct("entity_id", 0.01), F.lit(1)).alias("approx_active_entities")
    )


def approx_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid amounts per store (rank error 1e-4)."""
    s = common.silver(spark, root).filter(F.col("is_valid_record") & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return s.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "store_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_entities(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers with the most transactions, estimated in bounded memory."""
    f = common.fact(spark, root)
    top = heavy_hitters(f, "entity_id", top=20).withColumnRenamed("item", "entity_id")
    order = [F.col("est_count").desc(), F.col("entity_id").asc()]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "entity_id", "est_count")


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Quantity filled with an approximate batch median (one of the batch's own values)."""
    b = common.bronze(spark, root).filter(
        F.col("sale_id").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    )
    med = b.groupBy("batch_id").agg(F.percentile_approx("quantity", 0.5, 10000).alias("_m"))
    med = med.select(F.col("batch_id").alias("_b"), "_m")
    j = b.join(med, b["batch_id"].eqNullSafe(med["_b"]), "left")
    return j.select(
        "file_id", "row_no", "batch_id",
        F.coalesce(F.col("quantity").cast("double"), F.col("_m").cast("double"), F.lit(0.0)).alias("quantity"),
        F.col("quantity").isNull().alias("imputed"),
    )


def sales_priced_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every dated Silver sale priced with the product version valid on its sale date.

    An as-of (range) join: sales join the product's versions on the product id,
    and the version whose interval [valid_from, valid_to) holds the sale time
    is kept. A product has few versions, so the equi-join on the product id
    bounds the candidates of each sale; the price history is broadcast only
    after its size is checked.
    """
    from refinery.jobs.catalog import product_price_history

    s = common.silver(spark, root).filter(F.col("sale_date").isNotNull()).select(
        "file_id", "row_no", "batch_id", "sale_id", "store_id", "product_id", "sale_date", "amount", "quantity")
    hist = product_price_history(spark, root).select(
        F.col("product_id").alias("_pid"), "valid_from", "valid_to",
        parse_number(F.col("price")).alias("list_price"), clean_double(F.col("cost")).alias("unit_cost"))
    hist = bounded_broadcast(hist)
    cond = (
        (s["product_id"] == hist["_pid"])
        & (hist["valid_from"] <= s["sale_date"])
        & (hist["valid_to"].isNull() | (s["sale_date"] < hist["valid_to"]))
    )
    j = s.join(hist, cond, "left")
    return j.select(
        "file_id", "row_no", "batch_id", "sale_id", "store_id", "product_id", "sale_date", "amount", "quantity",
        "valid_from", "list_price", "unit_cost",
        (F.col("amount") - F.col("unit_cost") * F.coalesce("quantity", F.lit(1.0))).alias("margin"),
    )


def store_weekly_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and margin per store and week (weeks start on Monday) from sales priced as of their date.

    Cost is the product version's unit cost times the quantity (1 when
    missing); lines whose product has no version valid on the sale date count
    as unpriced and add no cost.
    """
    priced = sales_priced_as_of(spark, root)
    cost = F.col("unit_cost") * F.coalesce("quantity", F.lit(1.0))
    agg = priced.groupBy("store_id", F.to_date(F.date_trunc("week", "sale_date")).alias("week_start")).agg(
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("revenue"),
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("cost"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("unit_cost").isNull()).alias("unpriced_lines"),
    )
    return agg.select("store_id", "week_start", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"),
                      "lines", "unpriced_lines")


def member_sales_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, transactions and customers per member tier and sale month.

    A customer's tier is that of the smallest-numbered current member whose
    normalized name equals the customer (as in the member enrichment);
    customers matching no member fall under 'none', and a member without a
    tier under 'unknown'. Rows without a sale date are left out.
    """
    from refinery.jobs.catalog import member_current_profile

    prof = member_current_profile(spark, root).groupBy(F.col("name").alias("entity_id")).agg(
        F.min_by(F.struct("tier"), F.col("member_id")).alias("_m"), F.lit(True).alias("_member"))
    prof = bounded_broadcast(prof)
    f = common.fact(spark, root).filter(F.col("transaction_date").isNotNull())
    j = f.join(prof, "entity_id", "left")
    tier = F.when(F.col("_member").isNull(), F.lit("none")).otherwise(F.coalesce(F.col("_m.tier"), F.lit("unknown")))
    return j.groupBy(tier.alias("tier"), F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.sum("transaction_amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("entity_id").alias("customers"),
    )


def upload_volume_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source system and month of batch time: files, lines landed, lines rejected and the rejected share."""
    res = common.cleaned(spark, root)
    b = common.bronze(spark, root)
    month = F.substring("_ingestion_timestamp", 1, 7)
    landed = b.groupBy(F.col("_source_system").alias("source_system"), month.alias("month")).agg(
        F.count_distinct("file_id").alias("files"), F.count(F.lit(1)).alias("lines"))
    rejected = res.rejected.groupBy(F.col("_source_system").alias("source_system"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("rejected_lines"))
    out = landed.join(rejected, landed["source_system"].eqNullSafe(rejected["source_system"])
                      & landed["month"].eqNullSafe(rejected["month"]), "left").drop(rejected["source_system"]).drop(rejected["month"])
    return out.select(
        "source_system", "month", "files", "lines",
        F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
        (F.coalesce("rejected_lines", F.lit(0)) / F.col("lines")).alias("rejected_share"),
    )
