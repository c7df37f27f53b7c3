"""Plan properties: no Python evaluation, no Cartesian products, pruned scans."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from kedai import jobs
from kedai.operators import facts, marts, quarantine
from kedai.plans.lake import Lake

PURE_JOBS = [
    "stg_orders", "fct_orders", "fct_order_items", "fct_payments", "fct_shipments", "mart_orders",
    "mart_daily_revenue", "approx_daily_revenue", "mart_customer_metrics", "mart_product_performance",
    "mart_shipments", "checks_staging", "checks_warehouse", "column_tests_marts", "column_metrics",
    "duplicate_keys", "invalid_values", "orphan_keys", "approx_column_profile", "kpi_uniqueness",
    "kpi_rule_consistency", "late_arrival_profile", "orphan_share_by_day", "failure_alerts",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.mart_daily_revenue(spark, small_dir))
    # The order-line scan reads ids, quantity and price, not the whole row.
    scans = [line for line in plan.split("\n") if "FileScan" in line and "order_items_raw" in line]
    assert scans and all("line_amount" not in s and "discount" not in s for s in scans)


def _shuffles(spark, df, *columns) -> int:
    """How many shuffles carry all of the columns when no table is small enough to broadcast."""
    modes = spark._jvm.org.apache.spark.sql.execution.ExplainMode
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = df.select("*")._jdf.queryExecution().explainString(modes.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    return sum(set(columns) <= set(re.findall(r"(\w+)#", found)) for found in inputs)


def test_lines_are_shuffled_once_for_products_and_variants(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, 1), (2, 1, None, 1), (3, 1, 1, None), (4, None, 2, 2), (5, 9, None, None)],
        "order_item_id long, order_id long, product_id long, variant_id long").selectExpr(
        "*", "1 AS quantity", "2 AS unit_price", "0 AS discount", "0 AS tax", "2 AS total_price",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_at")
    orders = spark.createDataFrame([(1,), (2,)], "order_id long") \
        .selectExpr("*", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS order_at")
    products = spark.createDataFrame([(1, "p"), (1, "q"), (None, "never")], "product_id long, product_sk string")
    variants = spark.createDataFrame([(1, "v"), (None, "never")], "variant_id long, variant_sk string")
    fact = facts.fct_order_items(lines, orders, products, variants)
    assert _shuffles(spark, fact, "order_item_id") == 2
    found = {tuple(row) for row in fact.select("order_item_id", "product_key", "variant_key").collect()}
    assert found == {(1, "p", "v"), (1, "q", "v"), (2, None, "v"), (3, "p", None), (3, "q", None), (4, None, None),
                     (5, None, None)}
    assert fact.count() == len(found)


def test_lines_are_shuffled_with_their_day_instead_of_their_time(spark):
    ids = spark.createDataFrame([(1, "2024-01-01 10:00:00"), (2, "2031-01-01 00:00:00")], "id long, at string")
    lines = ids.selectExpr("id AS order_item_id", "id AS order_id", "id AS product_id", "id AS variant_id", "1 AS quantity",
                           "2 AS unit_price", "0 AS discount", "0 AS tax", "2 AS total_price",
                           "CAST(at AS TIMESTAMP_NTZ) AS created_at")
    fact = facts.fct_order_items(lines, lines.selectExpr("order_id", "created_at AS order_at"),
                                 ids.selectExpr("id AS product_id", "'p' AS product_sk"),
                                 ids.selectExpr("id AS variant_id", "'v' AS variant_sk"))
    assert _shuffles(spark, fact, "order_item_id", "_created_on") == 2
    keys = {row.order_item_id: row.date_key for row in fact.collect()}
    assert keys == {1: hashlib.md5(b"2024-01-01").hexdigest(), 2: None}


def test_customers_of_flagged_lines_are_looked_up_per_order(spark):
    lines = spark.createDataFrame(
        [(1, "p", 1), (2, "p", 1), (3, "p", 1), (1, None, 0)], "order_key long, product_key string, quantity int") \
        .selectExpr("*", "1 AS unit_price", "1 AS total_price")
    orders = spark.createDataFrame([(1, "c"), (2, None), (2, "gone")], "order_id long, customer_key string")
    customers = spark.createDataFrame([("c",), ("d",)], "customer_sk string")
    products = spark.createDataFrame([("p",), ("q",)], "product_sk string")
    flagged = quarantine.flag_fact_integrity(lines, orders, customers, products)
    assert _shuffles(spark, flagged, "quantity") == 2
    found = sorted((row.order_key, row.quarantine_reason) for row in flagged.collect())
    assert found == [(1, "negative_qty_or_amount"), (1, "orphan_product_sk"), (2, "orphan_customer_sk"),
                     (2, "orphan_customer_sk"), (3, "orphan_customer_sk")]


def test_product_mart_drops_variant_keys_before_lines_meet_orders(spark):
    lines = spark.createDataFrame([(1, "p", "v", 2), (1, "p", "w", 1), (2, None, None, 1)],
                                  "order_key long, product_key string, variant_key string, quantity int") \
        .withColumn("unit_price", F.lit(5))
    orders = spark.createDataFrame([(1, "monday"), (1, "monday"), (3, "friday")], "order_id long, order_date string")
    products = spark.createDataFrame([("p", "Pen", "office"), ("q", "Quill", "office")],
                                     "product_sk string, title string, category string")
    variants = spark.createDataFrame([("v", 5), ("w", 5)], "variant_sk string, price int")
    mart = marts.mart_product_performance(lines, orders, products, variants)
    assert _shuffles(spark, mart, "quantity", "variant_key") == 1
    # The order landed twice, so its units count twice.
    found = {(row.product_key, row.order_date, row.price, row.total_orders, row.total_unit_sold) for row in mart.collect()}
    assert found == {("p", "monday", 5, 1, 6), (None, None, None, 0, 1)}


def test_product_mart_counts_repeated_dimension_rows_without_repeating_lines(spark):
    lines = spark.createDataFrame([(1, "p", "v", 2, 10), (1, "p", "v", 1, None)],
                                  "order_key long, product_key string, variant_key string, quantity int, unit_price int")
    orders = spark.createDataFrame([(1, "monday")], "order_id long, order_date string")
    products = spark.createDataFrame([("p", "Pen", "office")] * 2, "product_sk string, title string, category string")
    variants = spark.createDataFrame([("v", 5), ("v", 5), ("v", 5), ("v", 7)], "variant_sk string, price int")
    mart = marts.mart_product_performance(lines, orders, products, variants)
    assert "_v_copies" in _plan(mart)
    found = {row.price: (row.total_orders, row.total_unit_sold, row.total_revenue, row.avg_selling_price)
             for row in mart.collect()}
    assert found == {5: (1, 18, 120, 10.0), 7: (1, 6, 40, 10.0)}


def test_mart_tests_write_no_mart_that_is_read_once(spark, small_dir, monkeypatch):
    written, stage = {}, Lake.stage
    monkeypatch.setattr(Lake, "stage", lambda lake, df, name: written.update({name: df.columns}) or stage(lake, df, name))
    jobs.column_tests_marts(spark, small_dir)
    assert [name for name in written if name.startswith("mart_")] == ["mart_daily_revenue"]
    assert "order_item_key" not in written["fct_order_items"]


def test_alerts_and_pass_rates_write_no_mart_that_is_read_once(spark, small_dir, monkeypatch):
    written, stage = [], Lake.stage
    monkeypatch.setattr(Lake, "stage", lambda lake, df, name: written.append(name) or stage(lake, df, name))
    jobs.failure_alerts(spark, small_dir)
    assert [name for name in written if name.startswith("mart_")] == ["mart_daily_revenue"]
    written.clear()
    jobs.kpi_pass_rate(spark, small_dir)
    assert not [name for name in written if name.startswith("mart_")]


def test_mart_refresh_writes_facts_and_line_totals_once(spark, small_dir, monkeypatch):
    written, stage = [], Lake.stage
    monkeypatch.setattr(Lake, "stage", lambda lake, df, name: written.append(name) or stage(lake, df, name))
    assert jobs.marts_refresh_with_gate(spark, small_dir).count() == 1
    assert sorted(written) == sorted([*jobs.FACT_TABLES, "order_item_totals"])
