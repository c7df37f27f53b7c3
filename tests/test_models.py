"""Staging, warehouse and mart models against independent DuckDB statements."""

import os

import pytest

from compare import assert_same_bag
from kedai import jobs
from kedai.operators import reference_sql as ref

MODELS = [
    "stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_product_variants", "stg_payments",
    "stg_shipments", "dim_customers", "dim_products", "dim_product_variants", "fct_orders", "fct_order_items",
    "fct_payments", "fct_shipments", "order_item_totals", "payments_by_status", "paid_totals", "mart_orders",
    "mart_daily_revenue", "mart_customer_metrics", "mart_product_performance", "mart_shipments",
]


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_bag(getattr(jobs, name)(spark, odd_dir), getattr(ref, name.upper()), odd_dir)


@pytest.mark.parametrize("name", ["mart_daily_revenue", "mart_orders", "fct_order_items"])
def test_model_matches_reference_small(spark, small_dir, name):
    assert_same_bag(getattr(jobs, name)(spark, small_dir), getattr(ref, name.upper()), small_dir)


def test_staging_keeps_every_row(spark, odd_dir):
    m = jobs.models_for(spark, odd_dir)
    for name, df in m.staging_tables().items():
        source = {"stg_customers": "customers_raw", "stg_orders": "orders_raw",
                  "stg_order_items": "order_items_raw", "stg_products": "products_raw",
                  "stg_product_variants": "product_variants_raw", "stg_payments": "payments_raw",
                  "stg_shipments": "shipments_raw"}[name]
        assert df.count() == m.raw[source].count(), name


def test_daily_revenue_sums_to_order_total(spark, odd_dir):
    m = jobs.models_for(spark, odd_dir)
    total = m.fct_orders.agg({"order_amount": "sum"}).first()[0]
    daily = m.mart_daily_revenue.agg({"daily_revenue": "sum"}).first()[0]
    assert daily == total


def test_hand_cases_marts(spark):
    """Known cases: revenue 100 with 40 paid and 100 failed; orders 3 and 4 on one day."""
    import datetime as dt

    from kedai.operators import marts

    fo = spark.createDataFrame(
        [("k1", 1, "c1", None, dt.datetime(2024, 1, 1, 9), "paid", "SGD", 3),
         ("k2", 2, "c1", None, dt.datetime(2024, 1, 1, 17), "paid", "SGD", 4)],
        "order_key string, order_id bigint, customer_key string, date_key string, order_date timestamp_ntz, "
        "status string, currency string, order_amount bigint")
    fi = spark.createDataFrame([(1, 1, 100)], "order_key bigint, quantity int, unit_price int")
    fp = spark.createDataFrame([(1, 40, "paid"), (1, 100, "failed")], "order_id bigint, amount int, status string")
    dc = spark.createDataFrame([], "customer_sk string, name string, country string")
    totals = marts.order_item_totals(fi)
    mo = marts.mart_orders(fo, totals, marts.payments_by_status(fp), dc)
    flags = sorted((r["order_id"], r["payment_flag"]) for r in mo.collect())
    assert flags == [(1, "Fully Paid"), (1, "Partial"), (2, "Not Paid")]
    daily = marts.mart_daily_revenue(fo, totals, marts.paid_totals(fp)).collect()
    assert len(daily) == 1 and daily[0]["avg_order_value"] == 3.5


def test_flagship_runs_on_smallest_set(spark, small_dir):
    df = jobs.mart_daily_revenue(spark, small_dir)
    assert df.count() > 0
    assert os.path.isdir(small_dir)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_approx_daily_revenue_error_bounds(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    approx = {r["order_date"]: r for r in jobs.approx_daily_revenue(spark, folder).collect()}
    exact = {r["order_date"]: r for r in jobs.mart_daily_revenue(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for day, e in exact.items():
        a = approx[day]
        for col in ("daily_revenue", "total_payments_received", "total_items_sold"):
            assert a[col] == e[col]
        for col in ("total_orders", "unique_customers"):
            if e[col] < 100:
                assert a[col] == e[col]
            else:
                assert abs(a[col] - e[col]) <= 0.05 * e[col]
