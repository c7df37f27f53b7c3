"""Quarantine rules against reference SQL, plus hand-computed cases."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same_bag
from kedai import jobs
from kedai.operators import quarantine
from kedai.operators import reference_sql as ref

UTC = dt.timezone.utc

NAMES = [
    "quarantine_bronze_customers", "quarantine_bronze_orders", "quarantine_bronze_order_items",
    "quarantine_bronze_payments", "quarantine_bronze_products", "quarantine_bronze_product_variants",
    "quarantine_bronze_shipments", "quarantine_stg_customers", "quarantine_stg_orders",
    "quarantine_stg_order_items", "quarantine_stg_payments", "quarantine_stg_products",
    "quarantine_stg_product_variants", "quarantine_stg_shipments", "quarantine_dim_customers",
    "quarantine_dim_products", "quarantine_dim_product_variants", "quarantine_fct_orders",
    "quarantine_fct_order_items", "quarantine_fct_payments", "quarantine_fct_shipments",
    "quarantine_fact_integrity", "purge_quarantined_lines",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_bag(getattr(jobs, name)(spark, odd_dir), getattr(ref, name.upper()), odd_dir,
                    ignore=("scan_batch_id",))


def test_ledger_summary_matches_sql(spark, odd_dir):
    assert_same_bag(jobs.quarantine_bronze_ledger(spark, odd_dir), ref.QUARANTINE_BRONZE_LEDGER, odd_dir)


def _orders(spark, rows):
    from kedai.schemas import BRONZE_SCHEMAS

    return spark.createDataFrame(rows, BRONZE_SCHEMAS["orders_raw"])


def test_order_with_both_ids_null_gives_two_ledger_rows(spark):
    env = (dt.datetime(2024, 3, 1, tzinfo=UTC), "storefront_db", "b1", "I", dt.datetime(2024, 3, 1, tzinfo=UTC),
           False)
    ahead = dt.datetime(2024, 4, 4, tzinfo=UTC)
    df = _orders(spark, [
        (None, 1, None, dt.datetime(2024, 2, 1, tzinfo=UTC), "paid", "SGD", Decimal("5.00"), *env),
        (7, 1, 3, ahead, "paid", "SGD", Decimal("5.00"), *env),
    ])
    got = sorted(r["quarantine_reason"] for r in quarantine.quarantine_bronze_orders(df, batch_id="t").collect())
    assert got == ["customer_id_null", "order_id_null", "order_ts_out_of_range"]


def test_shipment_three_days_ahead_is_not_quarantined(spark):
    from kedai.schemas import BRONZE_SCHEMAS

    env = (dt.datetime(2024, 3, 1, tzinfo=UTC), "s", "b", "I", dt.datetime(2024, 3, 1, tzinfo=UTC), False)
    df = spark.createDataFrame([(1, 2, "C", "Standard", "TRK-1", dt.datetime(2024, 4, 4, tzinfo=UTC), "shipped",
                                 *env)], BRONZE_SCHEMAS["shipments_raw"])
    assert quarantine.quarantine_bronze_shipments(df, batch_id="t").count() == 0


def test_zero_payment_only_in_warehouse_copy(spark):
    stg = spark.createDataFrame([(1, 2, "PayNow", 0, dt.datetime(2024, 1, 1), "paid", None)],
                                "payment_id bigint, order_id bigint, payment_method string, amount int, "
                                "paid_at timestamp_ntz, status string, load_ts timestamp")
    assert quarantine.quarantine_stg_payments(stg).count() == 0
    fact = stg.selectExpr("'k' AS payment_key", "payment_id", "order_id", "amount")
    assert quarantine.quarantine_fct_payments(fact).count() == 1


def test_null_status_escapes_list_rule(spark):
    stg = spark.createDataFrame([(1, 2, 1, dt.datetime(2024, 1, 1), None, "SGD", None, None)],
                                "order_id bigint, customer_id bigint, channel_id int, order_at timestamp_ntz, "
                                "status string, currency string, total_amount bigint, load_ts timestamp")
    assert quarantine.quarantine_stg_orders(stg).count() == 0


def test_bronze_rules_are_one_scan(spark, odd_dir):
    df = jobs.read_raw(spark, odd_dir, "orders_raw")
    plan = quarantine.quarantine_bronze_orders(df, batch_id="t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Generate" in plan


def test_purge_is_idempotent(spark, odd_dir):
    m = jobs.models_for(spark, odd_dir)
    flagged = quarantine.flag_fact_integrity(m.fct_order_items, m.fct_orders, m.dim_customers, m.dim_products)
    once = quarantine.purge_quarantined(m.fct_order_items, flagged)
    twice = quarantine.purge_quarantined(once, flagged)
    assert once.count() == twice.count()


def test_calendar_copy_selects_rows_missing_parts(spark):
    from pyspark.sql import functions as F

    from kedai.operators.dimensions import dim_dates

    # Made-up defect: the month is blanked on every 1 January.
    calendar = dim_dates(spark).withColumn(
        "month", F.when((F.col("month") == 1) & (F.col("day") == 1), F.lit(None)).otherwise(F.col("month")))
    copy = quarantine.quarantine_dim_dates(calendar)
    rows = copy.collect()
    assert len(rows) == 13  # 2018 to 2030
    assert {r["quarantine_reason"] for r in rows} == {"invalid_date_record"}
    assert {r["source_model"] for r in rows} == {"dim_date"}
    assert quarantine.quarantine_dim_dates(dim_dates(spark)).count() == 0


def test_scans_of_one_table_can_run_at_the_same_time(spark, small_dir):
    from concurrent.futures import ThreadPoolExecutor

    expected = jobs.quarantine_bronze_customers(spark, small_dir).count()
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda _: jobs.quarantine_bronze_customers(spark, small_dir).count(), range(8)))
    assert counts == [expected] * 8
