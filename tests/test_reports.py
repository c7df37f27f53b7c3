"""Reports and late-arrival jobs against reference SQL, full rebuilds and small hand cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag
from kedai import jobs
from kedai.operators import history, report_sql, reports
from kedai.plans import incremental
from kedai.plans.lake import Lake
from kedai.session import lit_instant

REPORTS = ["refund_exposure", "unshipped_orders", "relationship_failures", "kpi_completeness_warehouse",
           "kpi_freshness_staging_marts", "quality_trend_by_day", "revenue_reconciliation", "sales_by_market_month"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_bag(getattr(jobs, name)(spark, odd_dir), getattr(report_sql, name.upper()), odd_dir)


def test_an_order_is_late_after_five_whole_days(spark):
    at = dt.datetime(2024, 3, 26)
    orders = spark.createDataFrame([(1, 7, at, "paid"), (2, 7, at + dt.timedelta(seconds=1), "paid"), (3, None, at, "paid")],
                                   "order_id bigint, customer_id bigint, order_at timestamp_ntz, status string")
    parcels = spark.createDataFrame([(1, None), (3, dt.datetime(2024, 3, 31))], "order_id bigint, shipped_at timestamp_ntz")
    assert [tuple(r) for r in reports.unshipped_orders(orders, parcels).collect()] == [(1, 7, at, 6, True)]


def test_incremental_refresh_equals_a_full_rebuild(spark, odd_dir):
    lake, raw, everything = Lake.default(spark), jobs._raw_tables(spark, odd_dir), jobs.models_for(spark, odd_dir)
    store = lake.tables(jobs._fresh_table("updated"))
    earlier = {name: df.filter(F.col("_ingested_at") < lit_instant(jobs.FIRST_SNAPSHOT)) for name, df in raw.items()}
    incremental.apply_landed(lake, store, earlier, with_marts=False)
    before = store.last()
    changes = incremental.apply_landed(lake, store, raw, with_marts=False).collect()
    assert {row.table_name for row in changes} == {*incremental.DIMENSIONS, *[fact[0] for fact in incremental.FACTS]}
    for row in changes:
        name, table = row.table_name, store.read(row.table_name)
        assert incremental.count_changes(getattr(everything, name), table) == (0, 0), name
        assert (row.rows_added, row.rows_removed) == incremental.count_changes(store.read(name, before), table), name
        assert row.rows_after == row.rows_before + row.rows_added - row.rows_removed
    again = incremental.apply_landed(lake, store, raw, with_marts=False)
    assert again.filter("rows_added + rows_removed > 0").count() == 0


def test_released_facts_pass_now(spark, odd_dir):
    got = jobs.quarantine_release(spark, odd_dir)
    assert got.groupBy("table_name", "fact_key").count().filter("count > 1").count() == 0
    failing = jobs.quarantine_fct_orders(spark, odd_dir).groupBy("order_key").count()
    orders = got.filter("table_name = 'fct_orders'").join(failing, F.col("fact_key") == F.col("order_key"), "left")
    assert orders.filter("held_rows != coalesce(count, 0) OR (outcome = 'held') != (held_rows > 0)").count() == 0
    assert {r.outcome for r in got.select("outcome").distinct().collect()} == {"held", "released"}


def test_a_closed_account_ends_its_version_until_the_customer_returns(spark):
    at = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 7)]
    # Made-up profiles: opened, closed, closed again, back with the same profile; and one closed before it opened.
    rows = [(1, "a", "b1", at[0], "I"), (1, "a", "b2", at[1], "D"), (1, "a", "b3", at[2], "D"), (1, "a", "b4", at[3], "I"),
            (2, "z", "b1", at[0], "D"), (2, "b", "b5", at[4], "U"), (2, "b", "b6", at[5], "U"), (None, "n", "b6", at[5], "D")]
    staged = spark.createDataFrame(rows, "customer_id bigint, email string, _batch_id string, _ingested_at timestamp, _op string") \
        .selectExpr("*", "'n' AS name", "'SG' AS country", "'active' AS status", "TIMESTAMP_NTZ'2023-01-01' AS created_at")
    got = history.replay_batches(None, history.profiles_and_closures(staged), "customer_id",
                                 [*history.CUSTOMER_TRACKED, "_closed"], ["created_at"]).filter("NOT _closed")
    day = lambda column: F.day(column).alias(column)
    assert sorted(map(tuple, got.select("customer_id", "email", day("valid_from"), day("valid_to")).collect())) == [
        (1, "a", 1, 2), (1, "a", 4, None), (2, "b", 5, None)]


def test_histories_agree_where_no_account_is_closed(spark, odd_dir):
    closed = spark.read.parquet(f"{odd_dir}/customers_raw.parquet").filter("_op = 'D'").select("customer_id").distinct()
    plain, with_closures = (job(spark, odd_dir).join(closed, "customer_id", "left_anti")
                            for job in (jobs.replay_customer_history, jobs.customer_history_with_closures))
    assert incremental.count_changes(plain, with_closures.select(*plain.columns)) == (0, 0)
