"""Layer semantics on small hand-built inputs, including odd rows (nulls, repeats, bad values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.functions.dates import parse_timestamp
from refinery.functions.numbers import parse_number
from refinery.functions.rules import email_ok, phone_ok
from refinery.functions.text import normalize_text
from refinery.operators import roles
from refinery.operators.clean import clean, quality_summary
from refinery.operators.landing import land
from refinery.operators.model import (
    daily_metrics, entity_lifetime_value, entity_summary, fact_transactions, gold_kpis,
)
from refinery.operators.reports import product_breakdown, sales_by_period, top_entities, top_sales

T0 = "2026-01-01T00:00:00Z"


def clock():
    return F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")


def _bronze(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("_ingestion_timestamp", F.lit(T0))


def test_landing_adds_lineage_and_keeps_rows(spark):
    lines = spark.createDataFrame([(1, 0, 1, "Alice"), (1, 1, 2, "Bob"), (1, 1, 2, "Bob"), (9, 0, 3, "Eve")],
                                  "file_id long, row_no int, id long, name string")
    uploads = spark.createDataFrame(
        [(1, 7, "customers.csv", "uploaded_files", dt.datetime(2026, 1, 1, 0, 0, 5, 900000)),
         (2, 7, "other.csv", "pos_upload", dt.datetime(2026, 1, 1, 0, 0, 1, 200000))],
        "file_id long, batch_id long, file_name string, source_system string, uploaded_at timestamp")
    b = land(lines, uploads)
    rows = b.orderBy("file_id", "row_no").collect()
    assert len(rows) == 4
    assert rows[0]["_ingestion_timestamp"] == "2026-01-01T00:00:01Z"
    assert rows[0]["source_file"] == "customers.csv" and rows[0]["layer"] == "bronze"
    assert rows[3]["batch_id"] is None and rows[3]["source_file"] is None


def test_silver_on_dirty_sales(spark):
    # F5-style dirty sales: a null key, a duplicate, a negative amount, bad contacts.
    rows = [
        (1, " Alice ", 10.0, 1, "2026-01-01", "555-123-4567", "alice@example.com"),
        (2, "ALICE", None, 2, "2026-01-02", "+15551234567", None),
        (3, "Bob", -5.0, 1, "2026-01-02", "5551234567", "bob@example.com"),
        (3, "Bob", 30.0, 1, "2026-01-03", None, None),
        (1, "Alice", 100.0, 1, "2026-01-04", None, None),
        (None, "Eve", 1000.0, 1, "2026-01-05", None, None),
        (4, None, 20.0, None, "not-a-date", "12345", "bad@"),
        (5, "Bob", 40.0, -3, "2026-02-10", None, None),
    ]
    schema = "sale_id long, name string, amount double, quantity long, sale_date string, phone string, email string"
    df = spark.createDataFrame(rows, schema).withColumn("_row_order", F.struct(F.monotonically_increasing_id().alias("i")))
    b = df.withColumn("batch_id", F.lit(1).cast("long")).withColumn("_ingestion_timestamp", F.lit(T0))
    res = clean(b)
    assert res.plan.keys == ["sale_id"]
    silver = {(r["sale_id"], r["is_valid_record"]): r for r in res.silver.collect()}
    assert len(silver) == 6
    assert silver[(2, True)]["amount"] == 25.0 and silver[(2, True)]["error_reason"] == "Imputed amount"
    assert silver[(3, False)]["error_reason"] == "Negative amount"
    assert silver[(3, True)]["amount"] == 30.0
    assert silver[(4, False)]["error_reason"] == "Imputed quantity; Invalid phone format; Invalid email format"
    assert silver[(4, False)]["quantity"] == 1.0 and silver[(4, False)]["name"] == ""
    assert silver[(1, True)]["amount"] == 10.0 and silver[(1, True)]["name"] == "alice"
    rejected = {r["reject_reason"] for r in res.rejected.collect()}
    assert rejected == {"NULL in primary key 'sale_id'", "Duplicate record"}
    assert res.rejected.count() + res.silver.count() == b.count()
    fact = fact_transactions(res.silver)
    assert fact.select("transaction_id").distinct().count() == 6
    ltv = {r["entity_id"]: r for r in entity_lifetime_value(fact).collect()}
    assert ltv["bob"]["entity_lifetime_value"] == 65.0 and ltv["bob"]["entity_tenure_days"] == 39
    assert ltv["alice"]["entity_lifetime_value"] == 35.0 and ltv["alice"]["entity_tenure_days"] == 1
    assert ltv[""]["entity_tenure_days"] == 0 and ltv[""]["first_transaction_date"] is None
    daily = [(r["metric_date"].isoformat(), r["daily_revenue_7day_avg"]) for r in daily_metrics(fact).orderBy("metric_date").collect()]
    assert daily == [("2026-01-01", 10.0), ("2026-01-02", 15.0), ("2026-01-03", 20.0), ("2026-02-10", 25.0)]
    cohort = sales_by_period(entity_summary(fact, clock()), "month").collect()
    assert [(r["period"], r["Total_Revenue"], r["Customer_Count"]) for r in cohort] == [("2026-01", 100.0, 2)]
    q = quality_summary(res.silver, clock()).first()
    assert (q["Total_Records"], q["Valid_Records"], q["Valid_Percentage"]) == (6, 4, 66.67)


def test_no_key_table_keeps_every_row(spark):
    b = spark.createDataFrame([(1.0,), (1.0,), (None,)], "amount double")
    res = clean(b, batch_col=None)
    assert res.plan.keys == []
    assert res.silver.count() == 3


def test_valid_and_invalid_copies_both_survive(spark):
    b = spark.createDataFrame([(1, 1, "555-123-4567"), (1, 1, "bad"), (1, 1, "555-123-4567"), (1, 2, "5551234567")],
                              "sale_id long, batch_id long, phone string")
    res = clean(b)
    out = sorted((r["batch_id"], r["is_valid_record"]) for r in res.silver.collect())
    assert out == [(1, False), (1, True), (2, True)]
    assert res.rejected.count() == 1


def test_status_is_kept_as_raw_status(spark):
    b = spark.createDataFrame([(1, "shipped")], "order_id long, status string").withColumn("batch_id", F.lit(1))
    r = clean(b).silver.first()
    assert r["raw_status"] == "shipped" and r["status"] == "validated" and r["layer"] == "silver"


def test_text_amounts_parse_and_default(spark):
    b = spark.createDataFrame([(1, "10"), (2, "abc"), (3, None)], "sale_id long, amount string").withColumn("batch_id", F.lit(1))
    res = clean(b)
    assert sorted((r["sale_id"], r["amount"], r["is_valid_record"]) for r in res.silver.collect()) == [
        (1, 10.0, True), (2, None, True), (3, None, True)]
    assert sorted(r["transaction_amount"] for r in fact_transactions(res.silver).collect()) == [0.0, 0.0, 10.0]


def test_all_null_numeric_is_filled_with_zero(spark):
    b = spark.createDataFrame([(1, None), (2, None)], "sale_id long, cost double").withColumn("batch_id", F.lit(1))
    rows = clean(b).silver.collect()
    assert all(r["cost"] == 0.0 and r["error_reason"] == "Imputed cost" for r in rows)


@pytest.mark.parametrize("phone,ok", [
    ("5551234567", True), ("555-123-4567", True), ("+15551234567", True), ("555-123-4567 ", True),
    ("", True), (None, True), ("15551234567", False), ("(555) 123-4567", False), ("  ", False),
    ("555.123.4567", False), ("12345", False),
])
def test_phone_rule(spark, phone, ok):
    df = spark.createDataFrame([(phone,)], "p string")
    assert df.select(phone_ok(F.col("p"))).first()[0] is ok


@pytest.mark.parametrize("email,ok", [
    ("a@b.co", True), ("A.B+c@Example.COM", True), (" a@b.co ", True), ("", True), (None, True),
    ("x@", False), ("a at b.com", False), ("ü@b.co", False), ("a@b", False), ("a b@c.de", False),
])
def test_email_rule(spark, email, ok):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(email_ok(F.col("e"))).first()[0] is ok


@pytest.mark.parametrize("text,value", [
    ("12", 12.0), ("-12.50", -12.5), (" 7.5 ", 7.5), (".5", 0.5), ("1e3", 1000.0),
    ("$12.50", None), ("1,234.50", None), ("N/A", None), ("NaN", None), ("-", None), ("", None),
    (None, None), ("1d", None), ("Infinity", None), ("1e999", None),
])
def test_number_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_number(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("2025-03-04", dt.datetime(2025, 3, 4)), ("2025-03-04T10:22:13", dt.datetime(2025, 3, 4, 10, 22, 13)),
    ("2025-03-04 10:22:13", dt.datetime(2025, 3, 4, 10, 22, 13)), ("3/4/2025", dt.datetime(2025, 3, 4)),
    ("2025/3/4", dt.datetime(2025, 3, 4)), (" 2025-03-04 ", dt.datetime(2025, 3, 4)),
    ("31/12/2025", None), ("00/00/0000", None), ("TBD", None), ("12:30:00", None), ("2025-02-30", None), ("", None),
])
def test_timestamp_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_timestamp(F.col("t"))).first()[0]
    assert got == value


def test_normalize_text_is_idempotent(spark):
    df = spark.createDataFrame([(" \tAlice Smith  ",), ("ALICE SMITH",), (None,)], "n string")
    once = df.select(normalize_text(F.col("n")).alias("n"))
    twice = once.select(normalize_text(F.col("n")).alias("n"))
    assert [r[0] for r in once.collect()] == ["alice smith", "alice smith", ""]
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


def test_roles_skip_date_and_id_columns():
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    schema = StructType([StructField("sales_id", LongType()), StructField("sales_date", StringType()),
                         StructField("amount", DoubleType()), StructField("candidate_id", StringType()),
                         StructField("lifetime_value", DoubleType())])
    r = roles.bind_roles(schema)
    assert r.amount == "amount" and r.date == "sales_date"
    assert roles.date_columns(schema) == ["sales_date"]


def test_bi_demo_sample(spark):
    # The twelve-row demo sample: four rows repeated three times, no key.
    base = [("Customer_A", 100, "products.csv"), ("Customer_B", 150, "sales.csv"),
            ("Customer_A", 200, "products.csv"), ("Customer_C", 75, "sales.csv")] * 3
    df = spark.createDataFrame(base, "name string, amount long, source_file string").select(
        "*", F.lit(T0).alias("_ingestion_timestamp"), F.lit(True).alias("is_valid_record"), F.lit("").alias("error_reason"),
        F.struct(F.monotonically_increasing_id().alias("i")).alias("_row_order"))
    fact = fact_transactions(df)
    assert fact.select("transaction_id").distinct().count() == 12
    summary = entity_summary(fact, clock())
    top = [(r["entity_id"], r["Total_Revenue"], r["Transaction_Count"]) for r in top_sales(summary, 10).collect()]
    assert top == [("Customer_A", 900.0, 6), ("Customer_B", 450.0, 3), ("Customer_C", 225.0, 3)]
    by_avg = [r["entity_id"] for r in top_entities(summary, "Average_Transaction", 3).collect()]
    assert by_avg == ["Customer_A", "Customer_B", "Customer_C"]
    k = gold_kpis(summary, clock()).first()
    assert (k["Total_Entities"], k["Total_Revenue"], k["Total_Transactions"], k["Average_Transaction"]) == (3, 1575.0, 12, 125.0)
    pb = [(r["Product"], r["Total_Sales"], r["Valid_Records"]) for r in product_breakdown(fact).collect()]
    assert pb == [("products.csv", 900.0, 6), ("sales.csv", 675.0, 6)]
    with pytest.raises(ValueError):
        top_entities(summary, "no_such_metric")


def test_ties_rank_binary_string_order(spark):
    fact = spark.createDataFrame([("9", 5.0), ("10", 5.0)], "entity_id string, transaction_amount double").select(
        "*", F.lit(None).cast("date").alias("transaction_date"), F.lit(True).alias("is_valid_record"))
    assert [r["entity_id"] for r in top_sales(entity_summary(fact, clock())).collect()] == ["10", "9"]


def test_whole_number_entities_render_without_fraction(spark):
    b = spark.createDataFrame([(1, 101.0, 5.0)], "sale_id long, store double, amount double").withColumn("batch_id", F.lit(1))
    fact = fact_transactions(clean(b).silver, entity="store")
    assert fact.first()["entity_id"] == "101"


def test_empty_input_gives_typed_empty_tables(spark):
    b = spark.createDataFrame([], "sale_id long, name string, amount double, sale_date string").withColumn("batch_id", F.lit(1))
    res = clean(b)
    fact = fact_transactions(res.silver)
    assert fact.count() == 0 and daily_metrics(fact).count() == 0
    assert entity_summary(fact, clock()).count() == 0
    assert gold_kpis(entity_summary(fact, clock()), clock()).first()["Total_Entities"] == 0


def test_union_sources_aligns_types_and_keeps_order(spark):
    from refinery.operators.landing import union_sources

    a = spark.createDataFrame([(1, "x")], "k long, a string")
    b = spark.createDataFrame([("7", 2.5)], "k string, b double")
    c = spark.createDataFrame([(3, 4)], "k int, b long")
    out = union_sources([("a.csv", a), ("b.csv", b), ("c.csv", c)], T0)
    assert out.columns[:3] == ["k", "a", "b"]
    types = dict(out.dtypes)
    assert types["k"] == "string" and types["b"] == "double"
    rows = sorted((r["source_file"], r["k"], r["a"], r["b"]) for r in out.collect())
    assert rows == [("a.csv", "1", "x", None), ("b.csv", "7", None, 2.5), ("c.csv", "3", None, 4.0)]
    assert union_sources([], T0, spark=spark).columns == ["_ingestion_timestamp", "_source_system", "source_file", "layer"]
    clash = spark.createDataFrame([("mine", "n")], "layer string, Name string")
    other = spark.createDataFrame([("m",)], "name string")
    both = union_sources([("a", clash), ("b", other)], T0)
    assert both.columns[:3] == ["raw_layer", "Name", "_ingestion_timestamp"]
    assert sorted((r["Name"], r["raw_layer"], r["layer"]) for r in both.collect()) == [("m", None, "bronze"), ("n", "mine", "bronze")]


def test_period_grains_and_semantic_errors(spark):
    from refinery.operators.semantic import metric_query, model_yaml

    summary = spark.createDataFrame(
        [("a", 10.0, dt.date(2026, 5, 3)), ("b", 5.0, dt.date(2026, 4, 1)), ("c", 1.0, None)],
        "entity_id string, Total_Revenue double, First_Seen date")
    assert [r["period"] for r in sales_by_period(summary, "quarter").collect()] == ["2026Q2"]
    assert [(r["period"], r["Customer_Count"]) for r in sales_by_period(summary, "year").collect()] == [("2026", 2)]
    with pytest.raises(ValueError):
        sales_by_period(summary, "week")
    daily = spark.createDataFrame([(dt.date(2026, 1, 1), 3, 10.0), (dt.date(2026, 1, 2), 2, 5.0)],
                                  "metric_date date, daily_active_entities bigint, daily_revenue double")
    views = {"mtr_daily_metrics": daily}
    total = metric_query(views, "mtr_daily_metrics", [], ["daily_active_entities", "daily_revenue"]).first()
    assert (total["daily_active_entities"], total["daily_revenue"]) == (5, 15.0)
    for bad in [("nope", [], ["daily_revenue"]), ("mtr_daily_metrics", ["entity_id"], []),
                ("mtr_daily_metrics", [], ["entity_count"])]:
        with pytest.raises(ValueError):
            metric_query(views, *bad)
    assert "name: fct_sales_transactions" in model_yaml()
