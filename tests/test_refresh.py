"""Gated refreshes: a clean landing passes every gate; a dirty one stops at staging."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kedai.operators import staging
from kedai.plans import refresh
from kedai.plans.lake import Lake
from kedai.schemas import BRONZE_SCHEMAS, RAW_TABLES
from kedai.sources.tables import read_raw

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)


def _clean_raw(spark):
    """Made-up, fully valid landing rows: two customers with one paid, shipped order each."""
    t = dt.datetime(2024, 3, 30, 10, tzinfo=UTC)
    env = (t, "storefront_db", "b1", "I", t, False)
    rows = {
        "customers_raw": [(1, "ann@shop.example", "Ann Lim", "SG", t, "active", *env),
                          (2, "budi@shop.example", "Budi Halim", "ID", t, "active", *env)],
        "products_raw": [(1001, "Nimbus Earbuds", "Audio", "Tidewell", True, t, *env),
                         (1002, "Orbit Charger", "Accessories", "Corvane", True, t, *env)],
        "product_variants_raw": [(10011, 1001, "SKU-0000AAAA", "0000000000017", Decimal("50.00"),
                                  Decimal("20.00"), True, *env),
                                 (10021, 1002, "SKU-0000BBBB", "0000000000024", Decimal("30.00"),
                                  Decimal("10.00"), True, *env)],
        "orders_raw": [(1, 1, 1, t, "paid", "SGD", Decimal("100.00"), *env),
                       (2, 1, 2, t + dt.timedelta(hours=1), "paid", "IDR", Decimal("60.00"), *env)],
        "order_items_raw": [(11, 1, 1001, 10011, 2, Decimal("50.00"), Decimal("0.00"), Decimal("3.50"),
                             Decimal("103.50"), t, *env),
                            (12, 2, 1002, 10021, 2, Decimal("30.00"), Decimal("0.00"), Decimal("2.10"),
                             Decimal("62.10"), t, *env)],
        "payments_raw": [(21, 1, "PayNow", Decimal("100.00"), "paid", t, *env),
                         (22, 2, "EWallet", Decimal("60.00"), "paid", t, *env)],
        "shipments_raw": [(31, 1, "SwiftPost", "Standard", "TRK-0000000001", t + dt.timedelta(days=1),
                           "shipped", *env),
                          (32, 2, "SwiftPost", "Express", "TRK-0000000002", t + dt.timedelta(days=1),
                           "shipped", *env)],
    }
    return {n: spark.createDataFrame(rows[n], BRONZE_SCHEMAS[n]) for n in RAW_TABLES}


def test_clean_landing_passes_every_gate(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="kedai-lake-"))
    summary = {r["layer"]: tuple(r) for r in refresh.refresh_layers(lake, _clean_raw(spark), AS_OF).collect()}
    assert summary["staging"][1:] == (True, 2 * 7, True)
    assert summary["warehouse"][1] is True and summary["warehouse"][3] is True
    assert summary["marts"][1] is True and summary["marts"][3] is True


def test_dirty_landing_stops_at_staging(spark, odd_dir):
    lake = Lake(spark, tempfile.mkdtemp(prefix="kedai-lake-"))
    raw = {n: read_raw(spark, odd_dir, n) for n in RAW_TABLES}
    with pytest.raises(refresh.GateFailed) as err:
        refresh.refresh_layers(lake, raw, AS_OF)
    assert err.value.run.layer == "staging"
    summary = {r["layer"]: tuple(r) for r in lake.read("reports", "layered_refresh").collect()}
    assert summary["staging"][1] is True and summary["staging"][3] is False
    assert summary["warehouse"] == ("warehouse", False, 0, None)
    assert not lake.exists("warehouse", "fct_orders")
    assert lake.read("quarantine", "quarantine_stg_orders").count() > 0
    alerts = lake.read("alerts", "failure_alerts").collect()
    assert [r["layer"] for r in alerts] == ["staging"]


def test_readers_keep_the_old_layer_until_the_new_one_is_complete(spark):
    lake, raw = Lake(spark, tempfile.mkdtemp(prefix="kedai-lake-")), _clean_raw(spark)
    refresh.refresh_staging(lake, raw, AS_OF)
    before = {name: lake.read("staging", name).count() for name in staging.STAGING_TABLES}
    # The second refresh brings twice the rows and fails in its last table.
    twice = {name: df.union(df) for name, df in raw.items()}
    broken = twice | {"shipments_raw": twice["shipments_raw"].withColumn(
        "shipment_id", F.assert_true(F.lit(False)).cast("bigint"))}
    with pytest.raises(Exception):
        refresh.refresh_staging(lake, broken, AS_OF)
    assert {name: lake.read("staging", name).count() for name in staging.STAGING_TABLES} == before
    refresh.refresh_staging(lake, twice, AS_OF, raise_on_failure=False)
    assert {name: lake.read("staging", name).count() for name in staging.STAGING_TABLES} == {
        name: 2 * rows for name, rows in before.items()}


def test_mart_gate_alerts_without_quarantine(spark, odd_dir):
    lake = Lake(spark, tempfile.mkdtemp(prefix="kedai-lake-"))
    from kedai import jobs

    m = jobs.models_for(spark, odd_dir)
    run = refresh.refresh_marts(lake, m.warehouse_tables(), AS_OF, raise_on_failure=False)
    assert not run.passed and run.quarantined_rows == 0 and run.checks == 75
    assert not lake.exists("quarantine", "quarantine_fct_orders")


def test_alerts_of_every_failed_gate_are_kept(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="kedai-alerts-"))
    failed = "layer string, table_name string, check_name string, outcome string"
    for layer in ("staging", "warehouse"):
        results = spark.createDataFrame([(layer, "t", "c", "fail")], failed)
        refresh._alert(lake, results, None)
    assert {row["layer"] for row in lake.read("alerts", "failure_alerts").collect()} == {"staging", "warehouse"}
