"""Order streams over test-built landing folders, stopped and restarted between arrivals."""

import tempfile

from pyspark.sql import functions as F

from kedai.operators import quarantine
from kedai.sources.tables import read_raw
from kedai.streaming import orders


def _arrivals(spark, folder, parts=2):
    raw = read_raw(spark, folder, "orders_raw")
    ranked = raw.withColumn("_wave", F.pmod(F.xxhash64("_batch_id"), F.lit(parts)))
    return raw, [ranked.filter(F.col("_wave") == i).drop("_wave") for i in range(parts)]


def _land(wave, landing):
    """One file per landing batch."""
    wave.repartition(4, "_batch_id").write.mode("append").partitionBy("_batch_id").parquet(landing)


def test_ingest_exactly_once_across_restarts(spark, small_dir):
    root = tempfile.mkdtemp(prefix="kedai-stream-")
    raw, waves = _arrivals(spark, small_dir)
    for wave in waves:
        _land(wave, f"{root}/landing")
        orders.run_bronze_ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ckpt")
    # A restart with nothing new adds nothing.
    orders.run_bronze_ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ckpt")
    got = orders.batch_totals(spark.read.parquet(f"{root}/bronze")).collect()
    want = orders.batch_totals(raw).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_daily_revenue_counts_late_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="kedai-stream-")
    raw, waves = _arrivals(spark, small_dir, parts=3)
    for wave in waves:
        _land(wave, f"{root}/landing")
        orders.run_daily_revenue(spark, f"{root}/landing", f"{root}/state", f"{root}/ckpt")
    got = {r["order_date"]: tuple(r) for r in orders.read_daily(spark, f"{root}/state").collect()}
    staged = raw.filter(F.col("order_ts").isNotNull()).select(
        F.to_date("order_ts").alias("order_date"), "order_id", "customer_id",
        F.round("total_amount", 0).cast("bigint").alias("amount"))
    want = staged.groupBy("order_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("r"), F.count_distinct("order_id"),
        F.count_distinct("customer_id")).collect()
    assert {r[0]: tuple(r) for r in want} == got


def test_streaming_quarantine_equals_batch_rules(spark, small_dir):
    root = tempfile.mkdtemp(prefix="kedai-stream-")
    raw, waves = _arrivals(spark, small_dir)
    for wave in waves:
        _land(wave, f"{root}/landing")
        orders.run_quarantine_tagging(spark, f"{root}/landing", f"{root}/ledger", f"{root}/ckpt", "s")
    cols = ["quarantine_reason", "order_id", "customer_id", "status", "order_ts", "total_amount"]
    got = orders.read_ledger(spark, f"{root}/ledger").select(*cols).collect()
    want = quarantine.quarantine_bronze_orders(raw, batch_id="x").select(*cols).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_revenue_after_a_replayed_epoch_and_a_missed_refresh(spark, small_dir):
    root = tempfile.mkdtemp(prefix="kedai-stream-")
    raw = read_raw(spark, small_dir, "orders_raw").filter(F.dayofmonth("order_ts") == 7)
    first, second = raw.randomSplit([0.5, 0.5], seed=3)

    def daily(state):
        orders.refresh_daily(spark, f"{root}/{state}")
        return sorted(map(repr, orders.read_daily(spark, f"{root}/{state}").collect()))

    orders.apply_revenue_epoch(raw, 0, f"{root}/whole")
    orders.apply_revenue_epoch(first, 0, f"{root}/state")
    assert daily("state") != daily("whole")
    orders.apply_revenue_epoch(second, 1, f"{root}/state")
    assert daily("state") == daily("whole")
    orders.apply_revenue_epoch(second, 1, f"{root}/state")
    assert daily("state") == daily("whole")


def test_landing_folders_are_listed_in_few_tasks(spark, tmp_path):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(name, "10000")
    orders.order_files(spark, str(tmp_path))
    assert int(spark.conf.get(name)) <= 4 * spark.sparkContext.defaultParallelism
