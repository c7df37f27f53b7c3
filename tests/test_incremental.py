"""Stored warehouse and marts after updates from new rows, against a full rebuild."""

import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from kedai import jobs
from kedai.plans import incremental
from kedai.plans.lake import Lake

FACTS = [fact for fact, *_ in incremental.FACTS]


@pytest.fixture(scope="module")
def updated(spark, small_dir):
    """A table set that two deliveries built, the second with rows that landed late."""
    lake, raw = Lake(spark, tempfile.mkdtemp(prefix="kedai-lake-")), jobs._raw_tables(spark, small_dir)
    store = lake.tables("warehouse")
    incremental.apply_landed(lake, store, {name: df.filter("_ingested_at < '2024-03-01'") for name, df in raw.items()})
    return lake, store, raw, incremental.apply_landed(lake, store, raw)


def test_updates_equal_a_full_rebuild(spark, small_dir, updated):
    _, store, _, summary = updated
    full = jobs.models_for(spark, small_dir)
    tables = {row.table_name: row for row in summary.collect()}
    assert set(tables) == {*incremental.DIMENSIONS, *FACTS, *incremental.MART_KEYS}
    for name, row in tables.items():
        assert incremental.count_changes(store.read(name), getattr(full, name)) == (0, 0), name
        assert row.rows_after == row.rows_before + row.rows_added - row.rows_removed == store.read(name).count()
        assert row.rows_added > 0


def test_the_same_delivery_again_changes_nothing(updated):
    lake, store, raw, _ = updated
    version = store.last().version
    again = incremental.apply_landed(lake, store, raw).collect()
    assert len(again) == 12 and all(row.rows_added == row.rows_removed == 0 for row in again)
    assert store.last().version == version


def test_an_update_writes_only_what_it_touches(spark, updated):
    lake, store, raw, _ = updated
    # Made up for the test: one more payment of a stored order.
    order = raw["orders_raw"].filter("order_id IS NOT NULL AND status = 'paid'").orderBy("order_id").first()
    late = raw["payments_raw"].limit(1).withColumns({
        "payment_id": F.lit(999_999_999).cast("bigint"), "order_id": F.lit(order.order_id).cast("bigint"),
        "status": F.lit("paid"), "_batch_id": F.lit("late")})
    before = store.last()
    changes = {row.table_name: row for row in incremental.apply_landed(
        lake, store, raw | {"payments_raw": raw["payments_raw"].union(late)}).collect()}
    assert changes["fct_payments"].rows_added >= 1 and changes["fct_order_items"].rows_added == 0
    assert changes["mart_daily_revenue"].rows_added <= 2
    for name in ("fct_payments", "mart_orders", "mart_daily_revenue"):
        written = store.last().tables[name][-1]
        assert written not in before.tables[name]
        assert store.open(written.folder).count() < 0.2 * store.read(name).count(), name


def test_tables_that_do_not_depend_on_each_other_are_updated_at_the_same_time():
    both = threading.Barrier(2, timeout=20)

    def make(name):
        both.wait()
        return name.upper()

    assert incremental.together(make, ["a", "b"]) == {"a": "A", "b": "B"}
