"""Suites, column tests, KPIs and profiles against independent DuckDB statements."""

import pytest

from compare import assert_same_bag
from kedai import jobs
from kedai.operators import reference_sql as ref

NAMES = [
    "checks_staging", "checks_warehouse", "checks_stg_customers", "checks_stg_orders", "checks_stg_order_items",
    "checks_stg_payments", "checks_stg_products", "checks_stg_product_variants", "checks_stg_shipments",
    "checks_mart_orders", "checks_mart_daily_revenue", "checks_mart_customer_metrics",
    "checks_mart_product_performance", "checks_mart_shipments", "column_tests_staging", "column_tests_marts",
    "kpi_pass_rate", "kpi_freshness_lag", "kpi_completeness", "kpi_uniqueness", "kpi_rule_consistency",
    "column_metrics", "duplicate_keys", "invalid_values", "orphan_keys",
    "snapshot_customers_scd2", "snapshot_products_scd2", "replay_customer_history", "replay_product_history",
    "orphan_share_by_day", "kpi_schema_compliance",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_bag(getattr(jobs, name)(spark, odd_dir), getattr(ref, name.upper()), odd_dir)


def test_approx_profile_within_bounds(spark, mid_dir):
    approx = {(r["table_name"], r["column_name"]): r for r in jobs.approx_column_profile(spark, mid_dir).collect()}
    exact = {(r["table_name"], r["column_name"]): r for r in jobs.column_metrics(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    raw = jobs.models_for(spark, mid_dir).raw
    for key, e in exact.items():
        a = approx[key]
        assert (a["row_count"], a["missing_count"]) == (e["row_count"], e["missing_count"])
        assert abs(a["approx_distinct"] - e["unique_count"]) <= max(0.05 * e["unique_count"], 1)
        if a["approx_median"] is not None:
            table, col = key
            df = raw[table].select(col).dropna()
            values = sorted(
                (r[0].timestamp() if hasattr(r[0], "timestamp") else float(r[0])) for r in df.collect())
            low = sum(v < a["approx_median"] for v in values)
            high = sum(v <= a["approx_median"] for v in values)
            slack = 0.01 * len(values) + 1
            assert low - slack <= len(values) / 2 <= high + slack, key


def test_late_arrival_profile_against_brute_force(spark, small_dir):
    raw = jobs.models_for(spark, small_dir).raw
    out = {(r["table_name"], r["source"]): r for r in jobs.late_arrival_profile(spark, small_dir).collect()}
    for table, column in jobs.EVENT_TIMES.items():
        rows = raw[table].select("_source", "_ingested_at", column).collect()
        for source in {r["_source"] for r in rows}:
            mine = [r for r in rows if r["_source"] == source]
            delays = sorted((r["_ingested_at"] - r[column]).total_seconds() / 3600 for r in mine
                            if r[column] is not None)
            got = out[(table, source)]
            assert got["rows"] == len(mine) and got["timed_rows"] == len(delays)
            assert got["late_rows"] == sum(d > 1.0 for d in delays)
            if delays:
                assert got["max_delay_hours"] == pytest.approx(max(delays))
                assert got["avg_delay_hours"] == pytest.approx(sum(delays) / len(delays))
                for q, col in ((0.5, "p50_delay_hours"), (0.95, "p95_delay_hours")):
                    low = sum(d < got[col] for d in delays)
                    high = sum(d <= got[col] for d in delays)
                    assert low - 0.01 * len(delays) - 1 <= q * len(delays) <= high + 0.01 * len(delays) + 1
