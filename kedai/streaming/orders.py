"""Order streams: bronze ingest, bronze quarantine tagging, daily revenue.

``run_*`` functions start a query with ``trigger(availableNow=True)``: the
query processes every file present when it starts (``max_files_per_trigger``
files per micro-batch) and stops, which is how a scheduled job drains a
landing folder. Started again later with the same checkpoint, it continues
with the files that arrived in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.operators import quarantine
from kedai.operators.staging import stg_orders
from kedai.schemas import BRONZE_SCHEMAS, LEDGER_SCHEMAS
from kedai.session import AS_OF, ensure_utc, limit_listing_tasks

ORDERS_SCHEMA = BRONZE_SCHEMAS["orders_raw"]


def order_files(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The landing folder of order files as a stream, with the declared schema.

    Files may lie in the folder itself or in one folder per landing batch
    (``_batch_id=...``).
    """
    ensure_utc(spark)
    limit_listing_tasks(spark)
    return (spark.readStream.schema(ORDERS_SCHEMA)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(landing).select(*ORDERS_SCHEMA.fieldNames()))


def run_bronze_ingest(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                      max_files_per_trigger: int = 1000) -> None:
    """Append every landed order row to the bronze table exactly once.

    The file sink records each micro-batch's files in its own commit log;
    readers of ``bronze_path`` see only committed files.
    """
    query = (order_files(spark, landing, max_files_per_trigger).writeStream
             .format("parquet").option("path", bronze_path).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def batch_totals(bronze: DataFrame) -> DataFrame:
    """Rows and summed totals per landing batch."""
    return bronze.groupBy("_batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
    )


def run_quarantine_tagging(spark: SparkSession, landing: str, ledger_path: str, checkpoint: str,
                           stream_name: str, as_of: dt.datetime = AS_OF, max_files_per_trigger: int = 1000) -> None:
    """Tag arriving order rows with the bronze order rules and append failures to the ledger.

    Each micro-batch writes its rows under ``scan_batch_id = <stream>-<epoch>``
    by dynamic partition overwrite, so a replayed epoch replaces its own rows.
    ``snapshot_ts`` is the processing time of the micro-batch.
    """
    schema = LEDGER_SCHEMAS["orders_qt"]

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        scan_id = f"{stream_name}-{epoch_id:010d}"
        tagged = quarantine.quarantine_bronze_orders(batch, as_of, scan_id)
        stamped = tagged.withColumn("snapshot_ts", F.current_timestamp())
        (stamped.select(*[f.name for f in schema.fields]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("scan_batch_id").parquet(ledger_path))

    query = (order_files(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    schema = LEDGER_SCHEMAS["orders_qt"]
    df = spark.read.schema(schema).parquet(ledger_path)
    return df.select(*[f.name for f in schema.fields])


def _append_by_day(df: DataFrame, path: str) -> None:
    """Few files per day; rebalancing still splits a day that is too large for one task."""
    df.hint("rebalance", "order_date").write.mode("append").partitionBy("order_date").parquet(path)


def _days_of(spark: SparkSession, path: str, days: list, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col("order_date").isin(days))


def apply_revenue_epoch(batch: DataFrame, epoch_id: int, state_root: str, as_of: dt.datetime = AS_OF) -> None:
    """Add one micro-batch of order rows to the daily revenue state.

    State lives in three tables partitioned by order day: revenue partial sums
    tagged with the epoch that produced them, and the (day, order) and (day,
    customer) pairs seen. Applying the same epoch again appends the same pairs,
    which distinct counts ignore, and the same partials under the same epoch,
    which are counted once, so a replayed epoch changes nothing.
    """
    staged = stg_orders(batch, as_of).where("order_at IS NOT NULL") \
        .selectExpr("CAST(order_at AS DATE) AS order_date", "order_id", "customer_id", "total_amount")
    partials = staged.groupBy("order_date").agg(
        F.expr("CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS revenue")) \
        .selectExpr(f"CAST({int(epoch_id)} AS BIGINT) AS epoch", "revenue", "order_date")
    _append_by_day(partials, f"{state_root}/revenue_partials")
    _append_by_day(staged.where("order_id IS NOT NULL").select("order_id", "order_date").distinct(),
                   f"{state_root}/order_pairs")
    _append_by_day(staged.where("customer_id IS NOT NULL").select("customer_id", "order_date").distinct(),
                   f"{state_root}/customer_pairs")


def refresh_daily(spark: SparkSession, state_root: str) -> None:
    """Recompute the days that epochs have touched since the daily table last included them.

    Every day of the table records its newest epoch, so days left over from a
    run that stopped before its refresh are found by the next one. Only the
    state of those days is read, and only those days are overwritten.
    """
    partials = spark.read.schema("epoch bigint, revenue bigint, order_date date") \
        .parquet(f"{state_root}/revenue_partials").dropDuplicates(["epoch", "order_date"])
    revenue = partials.groupBy("order_date").agg(
        F.expr("CAST(sum(revenue) AS BIGINT) AS daily_revenue"), F.max("epoch").alias("last_epoch"))
    try:
        stale = revenue.join(_daily(spark, state_root), ["order_date", "last_epoch"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stale = revenue
    # One row per calendar day at most.
    days = [r["order_date"] for r in stale.select("order_date").collect()]
    if not days:
        return
    orders = _days_of(spark, f"{state_root}/order_pairs", days, "order_id bigint, order_date date") \
        .groupBy("order_date").agg(F.expr("CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders"))
    customers = _days_of(spark, f"{state_root}/customer_pairs", days, "customer_id bigint, order_date date") \
        .groupBy("order_date").agg(F.expr("CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers"))
    daily = revenue.where(F.col("order_date").isin(days)) \
        .join(orders, "order_date", "left").join(customers, "order_date", "left").selectExpr(
            "daily_revenue",
            "coalesce(total_orders, CAST(0 AS BIGINT)) AS total_orders",
            "coalesce(unique_customers, CAST(0 AS BIGINT)) AS unique_customers",
            "last_epoch", "order_date")
    (daily.hint("rebalance", "order_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_date").parquet(f"{state_root}/daily"))


def run_daily_revenue(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                      as_of: dt.datetime = AS_OF, max_files_per_trigger: int = 1000) -> None:
    """Maintain daily revenue, distinct orders and distinct customers per order day.

    Micro-batches only add to the state; the daily table is refreshed once, after
    all landed files are read. Late rows of any age count; see
    ``apply_revenue_epoch`` for why a replayed micro-batch is harmless.
    """
    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            apply_revenue_epoch(batch, epoch_id, state_root, as_of)
        finally:
            batch.unpersist()

    query = (order_files(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    refresh_daily(spark, state_root)


def _daily(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.schema(
        "daily_revenue bigint, total_orders bigint, unique_customers bigint, last_epoch bigint, order_date date"
    ).parquet(f"{state_root}/daily")


def read_daily(spark: SparkSession, state_root: str) -> DataFrame:
    return _daily(spark, state_root).select("order_date", "daily_revenue", "total_orders", "unique_customers")
