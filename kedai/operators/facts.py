"""Facts: staged events looked up against the dimensions.

Every lookup is a left outer equi-join. A row matching several dimension rows
is repeated once per match (raw ids are not unique and nothing deduplicates
them); a row matching none keeps NULL keys; NULL never matches. An orphan
therefore loses its order id, because facts take it from the matched side,
which is how the warehouse checks find orphans.

Calendar lookups are computed, not joined: the calendar holds one row per day
and its key is the hash of the day, so the left join on the event's calendar
date equals hashing that date when it lies inside the calendar range and NULL
otherwise. That removes a join per fact without changing a single value.

Joins between facts and customers, orders or products are left to adaptive
execution: it broadcasts a side whose measured size is small and splits
skewed partitions (a reseller's orders, a best-selling product, NULL keys).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions import surrogate_key
from kedai.functions.keys import surrogate_key_sql
from kedai.operators.dimensions import CALENDAR_END, CALENDAR_START


def date_key(ts: Column | str, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of a time's date; NULL outside the calendar or for NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(c)
    return F.when(day.between(F.lit(start), F.lit(end)), surrogate_key(day))


def date_key_sql(ts: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> str:
    """``date_key`` as Spark SQL text over a time column."""
    day = f"CAST({ts} AS DATE)"
    return (f"CASE WHEN {day} BETWEEN DATE '{start.isoformat()}' AND DATE '{end.isoformat()}' "
            f"THEN {surrogate_key_sql(day)} END")


def fct_orders(stg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per staged order and matching customer row."""
    orders = stg_orders.select("order_id", "customer_id", "order_at", "status", "currency", "total_amount")
    customers = dim_customers.select(
        F.col("customer_id").alias("_c_customer_id"), F.col("customer_sk").alias("customer_key")
    )
    joined = orders.join(customers, orders["customer_id"] == customers["_c_customer_id"], "left")
    return joined.selectExpr(
        f"{surrogate_key_sql('order_id')} AS order_key",
        "order_id",
        "customer_key",
        f"{date_key_sql('order_at')} AS date_key",
        "order_at AS order_date",
        "status",
        "currency",
        "total_amount AS order_amount",
    )


def _order_lookup(stg_orders: DataFrame, *extra: str) -> DataFrame:
    return stg_orders.select(
        F.col("order_id").alias("_o_order_id"), *[F.col(c).alias(f"_o_{c}") for c in extra]
    )


def _catalogue_keys(stg_items: DataFrame, dim_products: DataFrame, dim_variants: DataFrame) -> DataFrame:
    """Product and variant keys of every pair of ids that lines name, one row per combination of matches."""
    products = dim_products.select(
        F.col("product_id").alias("_p_product_id"), F.col("product_sk").alias("product_key")
    )
    variants = dim_variants.select(
        F.col("variant_id").alias("_v_variant_id"), F.col("variant_sk").alias("variant_key")
    )
    pairs = stg_items.select(F.col("product_id").alias("_k_product_id"), F.col("variant_id").alias("_k_variant_id")).distinct()
    return pairs.join(products, F.col("_k_product_id") == products["_p_product_id"], "left") \
        .join(variants, F.col("_k_variant_id") == variants["_v_variant_id"], "left") \
        .select("_k_product_id", "_k_variant_id", "product_key", "variant_key")


def fct_order_items(stg_items: DataFrame, stg_orders: DataFrame, dim_products: DataFrame,
                    dim_variants: DataFrame, all_items: DataFrame | None = None) -> DataFrame:
    """One row per staged line and combination of order, product and variant matches.

    Products and variants are looked up once per pair of ids, so the lines
    are shuffled for that once instead of twice, and without the long keys. Of the time
    of a line only the day is needed, which takes less room in a shuffle. The pairs are
    read from ``all_items`` if given: lines that include ``stg_items`` and are cheaper to read.
    """
    lines = stg_items.select(
        "order_item_id", "order_id", "product_id", "variant_id", "quantity", "unit_price",
        "discount", "tax", "total_price", F.to_date("created_at").alias("_created_on"),
    )
    orders = _order_lookup(stg_orders, "order_at")
    keys = _catalogue_keys(stg_items if all_items is None else all_items, dim_products, dim_variants)
    same_pair = F.col("product_id").eqNullSafe(F.col("_k_product_id")) & F.col("variant_id").eqNullSafe(F.col("_k_variant_id"))
    joined = lines.join(orders, lines["order_id"] == orders["_o_order_id"], "left").join(keys, same_pair, "left")
    return joined.selectExpr(
        f"{surrogate_key_sql('order_item_id', 'product_id', 'variant_id')} AS order_item_key",
        "order_item_id",
        "_o_order_id AS order_key",
        "product_key",
        "variant_key",
        f"{date_key_sql('_created_on')} AS date_key",
        "quantity", "unit_price", "discount", "tax", "total_price",
        "_o_order_at AS order_date",
    )


def fct_payments(stg_payments: DataFrame, stg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per staged payment and combination of order and customer matches."""
    payments = stg_payments.select("payment_id", "order_id", "payment_method", "amount", "paid_at", "status")
    orders = _order_lookup(stg_orders, "customer_id")
    customers = dim_customers.select(
        F.col("customer_id").alias("_c_customer_id"), F.col("customer_sk").alias("customer_key")
    )
    joined = (
        payments.join(orders, payments["order_id"] == orders["_o_order_id"], "left")
        .join(customers, F.col("_o_customer_id") == customers["_c_customer_id"], "left")
    )
    return joined.selectExpr(
        f"{surrogate_key_sql('payment_id', 'order_id')} AS payment_key",
        "payment_id",
        "_o_order_id AS order_id",
        "customer_key",
        f"{date_key_sql('paid_at')} AS date_key",
        "paid_at AS paid_date",
        "amount",
        "payment_method",
        "status",
    )


def fct_shipments(stg_shipments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per staged shipment and matching order."""
    shipments = stg_shipments.select(
        "shipment_id", "order_id", "shipped_at", "carrier", "service", "tracking_number", "status"
    )
    orders = _order_lookup(stg_orders)
    joined = shipments.join(orders, shipments["order_id"] == orders["_o_order_id"], "left")
    return joined.selectExpr(
        f"{surrogate_key_sql('shipment_id', 'order_id')} AS shipment_key",
        "shipment_id",
        "_o_order_id AS order_id",
        f"{date_key_sql('shipped_at')} AS date_key",
        "shipped_at AS ship_date",
        "carrier", "service", "tracking_number", "status",
    )


# Reference SQL (DuckDB); expects staging and dimension relations by name.
FCT_ORDERS_SQL = """
SELECT d_o.order_key, d_o.order_id, c.customer_sk AS customer_key, cal.date_sk AS date_key,
       d_o.order_at AS order_date, d_o.status, d_o.currency, d_o.total_amount AS order_amount
FROM (SELECT *, md5(coalesce(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_key
      FROM stg_orders) d_o
LEFT JOIN dim_customers c ON d_o.customer_id = c.customer_id
LEFT JOIN dim_dates cal ON CAST(d_o.order_at AS DATE) = cal.date_day"""

FCT_ORDER_ITEMS_SQL = """
SELECT md5(concat_ws('-', coalesce(CAST(i.order_item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(i.product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(i.variant_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS order_item_key,
       i.order_item_id, o.order_id AS order_key, p.product_sk AS product_key, v.variant_sk AS variant_key,
       cal.date_sk AS date_key, i.quantity, i.unit_price, i.discount, i.tax, i.total_price,
       o.order_at AS order_date
FROM stg_order_items i
LEFT JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN dim_products p ON i.product_id = p.product_id
LEFT JOIN dim_product_variants v ON i.variant_id = v.variant_id
LEFT JOIN dim_dates cal ON CAST(i.created_at AS DATE) = cal.date_day"""

FCT_PAYMENTS_SQL = """
SELECT md5(concat_ws('-', coalesce(CAST(p.payment_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(p.order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS payment_key,
       p.payment_id, o.order_id, c.customer_sk AS customer_key, cal.date_sk AS date_key,
       p.paid_at AS paid_date, p.amount, p.payment_method, p.status
FROM stg_payments p
LEFT JOIN stg_orders o ON p.order_id = o.order_id
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
LEFT JOIN dim_dates cal ON CAST(p.paid_at AS DATE) = cal.date_day"""

FCT_SHIPMENTS_SQL = """
SELECT md5(concat_ws('-', coalesce(CAST(s.shipment_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(s.order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS shipment_key,
       s.shipment_id, o.order_id, cal.date_sk AS date_key, s.shipped_at AS ship_date,
       s.carrier, s.service, s.tracking_number, s.status
FROM stg_shipments s
LEFT JOIN stg_orders o ON s.order_id = o.order_id
LEFT JOIN dim_dates cal ON CAST(s.shipped_at AS DATE) = cal.date_day"""
