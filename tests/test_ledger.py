"""The sales ledger and daily metrics, whatever the order of merges, and the star schema's key check, on small made-up rows."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F
from refinery.plans.ledger import merge_batches, replaced_versions
from refinery.plans.star import UnresolvedKeys, calendar, publish, with_unknown

SILVER = "sale_id long, batch_id long, _ingestion_timestamp string, is_valid_record boolean, amount double"
BATCHES = {
    1: [(1, 1, "2024-01-01", True, 1.0), (2, 1, "2024-01-01", True, 2.0), (3, 1, "2024-01-01", False, 3.0)],
    2: [(1, 2, "2024-01-02", True, 1.5), (2, 2, "2024-01-02", False, None), (3, 2, "2024-01-02", False, 3.5), (3, 2, "2024-01-02", True, 3.6)],
    3: [(1, 3, "2024-01-02", True, 1.7), (4, 3, "2024-01-02", True, 4.0)],
    None: [(1, None, None, True, 9.0), (5, None, None, False, 5.0)],
}
CURRENT = {(1, 3, 1.7, 4), (2, 1, 2.0, 2), (3, 2, 3.6, 3), (4, 3, 4.0, 1), (5, None, 5.0, 1)}


def merged(spark, table, batches):
    for rows in batches:
        df = merge_batches(spark, spark.createDataFrame(rows, SILVER), table, ["sale_id"], buckets=3)
    current = {(r["sale_id"], r["batch_id"], r["amount"], r["versions"]) for r in df.collect()}
    history = sorted((r["sale_id"], r["amount"] or 0.0, r["versions"]) for r in replaced_versions(spark, df, table).collect())
    return current, history


def test_any_order_of_merges_gives_the_same_ledger(spark, tmp_path):
    orders = list(itertools.permutations(BATCHES))[::7]
    found = [merged(spark, str(tmp_path / str(i)), [BATCHES[b] for b in order]) for i, order in enumerate(orders)]
    assert all(current == CURRENT for current, _ in found)
    assert all(history == found[0][1] for _, history in found) and len(found[0][1]) == 6


def test_merging_again_changes_nothing_and_a_corrected_batch_replaces_itself(spark, tmp_path):
    table = str(tmp_path / "ledger")
    first = merged(spark, table, [sum(BATCHES.values(), [])])
    assert first[0] == CURRENT
    assert merged(spark, table, [BATCHES[2]]) == first
    corrected = [(2, 3, "2024-01-02", True, 2.5)]  # sales 1 and 4 were in this batch by mistake
    current, history = merged(spark, table, [corrected])
    assert current == {(1, 2, 1.5, 3), (2, 3, 2.5, 3), (3, 2, 3.6, 3), (5, None, 5.0, 1)}
    assert len(history) == 6


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    table = tmp_path / "ledger"
    merge_batches(spark, spark.createDataFrame([(i, 1, "2024", True, 1.0) for i in range(200)], SILVER), str(table), ["sale_id"], buckets=8)
    files = lambda: {p.parent.name: p.name for p in (table / "current").rglob("*.parquet") if "bucket" in p.parent.name}
    before = files()
    merge_batches(spark, spark.createDataFrame([(7, 2, "2025", True, 2.0)], SILVER), str(table), ["sale_id"], buckets=8)
    after = files()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1


def test_star_schema_refuses_keys_that_do_not_resolve(spark, tmp_path):
    fact = spark.createDataFrame([("20240105", "1"), ("UNKNOWN", "2")], "date_key string, product_key string")
    dates = with_unknown(calendar(spark.sql("select explode(array(date'2024-01-05', date'2024-01-07', null)) day"), "day"), "date_key")
    assert {r["date_key"] for r in dates.collect()} == {"20240105", "20240106", "20240107", "UNKNOWN"}
    products = spark.createDataFrame([("1", "a"), ("2", "b")], "product_key string, name string")
    dims = lambda p: {"dates": (dates, "date_key"), "products": (p, "product_key")}
    assert publish(spark, fact, dims(products), str(tmp_path / "good")).count() == 2
    for i, wrong in enumerate((products.filter("name = 'a'"), products.union(products.filter("name = 'b'")))):
        with pytest.raises(UnresolvedKeys, match="'2'"):
            publish(spark, fact, dims(wrong), str(tmp_path / f"bad{i}"))
        assert not (tmp_path / f"bad{i}" / "fact").exists()
    assert dates.filter(F.col("date_key") == "UNKNOWN").first()["day"] is None
