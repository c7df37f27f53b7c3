"""Reports for operations and finance: open orders, refunds, revenue by source of truth, sales by market.

Every report aggregates its children to the grain of their parent before a join,
so a reseller, a best-seller or a NULL key is combined before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.functions.scalars import whole_days_between
from kedai.session import AS_OF, lit_wallclock


def _sum(value: str | Column) -> Column:
    """A whole-number sum that skips NULLs and is 0 when there is nothing to sum."""
    column = F.expr(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(column.cast("bigint")), F.lit(0).cast("bigint"))


def refund_exposure(stg_payments: DataFrame) -> DataFrame:
    """Paid, refunded and failed amounts per payment day and method, and the share of the last two over paid."""
    amount = lambda status: _sum(F.when(F.col("status") == status, F.col("amount"))).alias(f"{status}_amount")
    return stg_payments.filter(F.col("status").isin("paid", "refunded", "failed")) \
        .groupBy(F.to_date("paid_at").alias("paid_on"), "payment_method") \
        .agg(amount("paid"), amount("refunded"), amount("failed")) \
        .withColumn("exposure_ratio", F.try_divide((F.col("refunded_amount") + F.col("failed_amount")).cast("double"),
                                                   F.col("paid_amount").cast("double")))


def unshipped_orders(stg_orders: DataFrame, stg_shipments: DataFrame, as_of: dt.datetime = AS_OF,
                     patience_days: int = 5) -> DataFrame:
    """Paid orders that wait for more than ``patience_days`` whole days without a parcel having left.

    One row per order id and customer. A parcel without a ship time, or with one
    after ``as_of``, is booked but hasn't left.
    """
    now = lit_wallclock(as_of)
    waiting = stg_orders.filter("status = 'paid' AND order_id IS NOT NULL AND order_at IS NOT NULL") \
        .groupBy("order_id", "customer_id").agg(F.min("order_at").alias("ordered_at")) \
        .withColumn("days_waiting", whole_days_between("ordered_at", now).cast("int")) \
        .filter(F.col("days_waiting") > patience_days)
    parcels = stg_shipments.filter("order_id IS NOT NULL").groupBy(F.col("order_id").alias("_parcel_order")) \
        .agg(F.coalesce(F.bool_or(F.col("shipped_at") <= now), F.lit(False)).alias("_left"))
    return waiting.join(parcels, F.col("order_id") == F.col("_parcel_order"), "left") \
        .filter(~F.coalesce("_left", F.lit(False))) \
        .select("order_id", "customer_id", "ordered_at", "days_waiting",
                F.col("_parcel_order").isNotNull().alias("parcel_booked"))


def orphan_values(tables: Mapping[str, DataFrame], relations: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Every foreign key value without a parent, with the number of rows that hold it."""
    parts = []
    for child, column, parent, key in relations:
        values = tables[child].filter(F.col(column).isNotNull()) \
            .groupBy(F.col(column).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("child_rows"))
        parents = tables[parent].select(F.col(key).alias("_key")).filter("_key IS NOT NULL").distinct()
        parts.append(values.join(parents, F.col("key_value") == F.col("_key"), "left_anti").select(
            F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.{key}").alias("parent"),
            "key_value", "child_rows"))
    return reduce(DataFrame.unionByName, parts)


def quality_by_day(staged: DataFrame, failing: DataFrame, key: str, table_name: str) -> DataFrame:
    """Per landing day of a table: rows landed, rows failing its rules, and rows whose id landed on an earlier day.

    ``failing`` holds the rows of ``staged`` that fail. Both keep ``_ingested_at``.
    Rows are counted per id and day first, so an id's days are all that meets in one place.
    """
    day = F.to_date("_ingested_at").alias("landed_on")
    per_id = staged.select(F.col(key).alias("id"), day, F.lit(1).alias("landed"), F.lit(0).alias("failed")) \
        .unionByName(failing.select(F.col(key).alias("id"), day, F.lit(0).alias("landed"), F.lit(1).alias("failed"))) \
        .groupBy("id", "landed_on").agg(F.sum("landed").alias("landed"), F.sum("failed").alias("failed"))
    back = F.col("id").isNotNull() & (F.col("landed_on") > F.min("landed_on").over(Window.partitionBy("id")))
    return per_id.withColumn("returning", F.when(back, F.col("landed")).otherwise(0)).groupBy("landed_on").agg(
        F.sum("landed").alias("rows_landed"), F.sum("failed").alias("failed_rows"),
        F.sum("returning").alias("returning_rows")) \
        .select(F.lit(table_name).alias("table_name"), "landed_on", "rows_landed", "failed_rows",
                (F.col("failed_rows") * 100.0 / F.col("rows_landed")).cast("double").alias("failed_pct"),
                "returning_rows")


def revenue_reconciliation(stg_orders: DataFrame, stg_items: DataFrame, stg_payments: DataFrame,
                           daily_revenue: DataFrame) -> DataFrame:
    """Revenue per order day as order headers, order lines, payments and the finance mart tell it.

    An order is dated by its earliest time; its lines and payments count on that day.
    """
    orders = stg_orders.filter("order_id IS NOT NULL").groupBy("order_id").agg(
        F.to_date(F.min("order_at")).alias("order_date"), _sum("total_amount").alias("header_revenue"))
    lines = stg_items.groupBy(F.col("order_id").alias("_line_order")).agg(
        _sum("CAST(quantity AS BIGINT) * unit_price").alias("line_revenue"))
    paid = stg_payments.filter("status = 'paid'").groupBy(F.col("order_id").alias("_paid_order")) \
        .agg(_sum("amount").alias("paid_amount"))
    told = ["header_revenue", "line_revenue", "paid_amount", "mart_revenue"]
    by_order = orders.join(lines, F.col("order_id") == F.col("_line_order"), "left") \
        .join(paid, F.col("order_id") == F.col("_paid_order"), "left") \
        .select("order_date", F.lit(1).alias("orders"), *told[:3], F.lit(None).cast("bigint").alias("mart_revenue"))
    of_mart = daily_revenue.select("order_date", F.lit(0).alias("orders"), *[
        F.lit(None).cast("bigint").alias(c) for c in told[:3]], F.col("daily_revenue").cast("bigint").alias("mart_revenue"))
    return by_order.unionByName(of_mart).groupBy("order_date").agg(
        _sum("orders").alias("orders"), *[_sum(c).alias(c) for c in told]) \
        .withColumn("discrepancy_pct", F.try_divide(
            (F.greatest(*told) - F.least(*told)).cast("double") * 100.0, F.col("header_revenue").cast("double")))


def sales_by_market_month(stg_items: DataFrame, stg_orders: DataFrame, customer_history: DataFrame,
                          product_history: DataFrame) -> DataFrame:
    """Orders, units and revenue per month, country and category.

    Of several orders with one id, the latest counts. Its country is that of the
    customer's version in force at the order time, or of the first version for
    earlier orders; the category is the product's current one.
    """
    placed = stg_orders.filter("order_id IS NOT NULL").groupBy("order_id") \
        .agg(F.max(F.struct("order_at", "customer_id")).alias("latest")) \
        .select(F.col("order_id").alias("_placed"), F.col("latest.order_at").alias("order_at"),
                F.col("latest.customer_id").alias("customer_id")).filter("order_at IS NOT NULL")
    # One row per customer; a customer has at most one version per landing batch.
    far = F.lit("9999-01-01").cast("timestamp")
    versions = customer_history.groupBy(F.col("customer_id").alias("_customer")).agg(F.array_sort(F.collect_list(
        F.struct("valid_from", F.coalesce("valid_to", far).alias("valid_to"), "country"))).alias("versions"))
    at = F.col("order_at").cast("timestamp")
    in_force = F.filter("versions", lambda v: (v["valid_from"] <= at) & (at < v["valid_to"]))
    country = F.when(F.size(in_force) > 0, F.get(in_force, F.lit(0))["country"]) \
        .otherwise(F.get("versions", F.lit(0))["country"])
    booked = placed.join(versions, F.col("customer_id") == F.col("_customer"), "left") \
        .select("_placed", F.trunc("order_at", "month").alias("order_month"), country.alias("country"))
    current = product_history.filter("valid_to IS NULL").select(F.col("product_id").alias("_product"), "category")
    return stg_items.join(booked, F.col("order_id") == F.col("_placed")) \
        .join(current, F.col("product_id") == F.col("_product"), "left") \
        .groupBy("order_month", "country", "category", "order_id").agg(
            _sum("quantity").alias("units"), _sum("CAST(quantity AS BIGINT) * unit_price").alias("revenue")) \
        .groupBy("order_month", "country", "category").agg(
            F.count(F.lit(1)).alias("orders"), _sum("units").alias("units"), _sum("revenue").alias("revenue"))
