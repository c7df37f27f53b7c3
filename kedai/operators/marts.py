"""Business marts: sales, finance, customer value, product performance, logistics.

Child tables are aggregated to the order grain *before* they are joined to
the order fact (``order_item_totals``, ``payments_by_status``,
``paid_totals``), which both fixes each mart's grain and keeps the joins
one-to-few. No mart filters on order status, so cancelled orders count, and
"items" means order lines, not units. Line revenue is quantity times unit
price, ignoring discount and tax; products are widened to 64 bits first so
that they cannot overflow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.functions import int_div, whole_days_between
from kedai.session import AS_OF, lit_wallclock

UNKNOWN = "Unknown"


def _line_revenue():
    return F.col("quantity").cast("bigint") * F.col("unit_price").cast("bigint")


def order_item_totals(fct_items: DataFrame) -> DataFrame:
    """Per order key: line count, line revenue and mean unit price."""
    return fct_items.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum(_line_revenue()).alias("order_revenue"),
        F.avg("unit_price").cast("double").alias("avg_item_price"),
    )


def payments_by_status(fct_payments: DataFrame) -> DataFrame:
    """Per order and exact payment status: the summed amount."""
    return fct_payments.groupBy("order_id", "status").agg(
        F.sum("amount").cast("bigint").alias("total_paid_amount")
    ).select("order_id", "total_paid_amount", F.col("status").alias("payment_status"))


def paid_totals(fct_payments: DataFrame) -> DataFrame:
    """Per order: the sum of payments whose status is exactly ``paid``."""
    return (
        fct_payments.filter(F.col("status") == "paid")
        .groupBy("order_id")
        .agg(F.sum("amount").cast("bigint").alias("total_paid_amount"))
    )


def mart_orders(fct_orders: DataFrame, totals: DataFrame, by_status: DataFrame,
                dim_customers: DataFrame, placeholder: str = UNKNOWN) -> DataFrame:
    """Sales mart: one row per order fact row and payment status.

    An order with several payment statuses appears once per status, so a
    failed attempt of the full amount reads ``Fully Paid`` next to a partial
    ``paid`` row; summing this mart's revenue over-counts by design.
    """
    t = totals.select(
        F.col("order_key").alias("_t_order_key"), "total_items", "order_revenue"
    )
    p = by_status.select(
        F.col("order_id").alias("_p_order_id"), "total_paid_amount", "payment_status"
    )
    c = dim_customers.select(
        F.col("customer_sk").alias("_c_customer_sk"), F.col("name").alias("_c_name"),
        F.col("country").alias("_c_country"),
    )
    joined = (
        fct_orders.join(t, fct_orders["order_id"] == t["_t_order_key"], "left")
        .join(p, F.col("order_id") == p["_p_order_id"], "left")
        .join(c, F.col("customer_key") == c["_c_customer_sk"], "left")
    )
    items = F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("order_revenue"), F.lit(0)).cast("bigint")
    paid = F.coalesce(F.col("total_paid_amount"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_key",
        "order_id",
        "order_date",
        F.col("status").alias("order_status"),
        F.coalesce("_c_name", F.lit(placeholder)).alias("customer_name"),
        F.coalesce("_c_country", F.lit(placeholder)).alias("country"),
        items.alias("unique_item_count"),
        revenue.alias("order_revenue"),
        F.coalesce(int_div(revenue, items), F.lit(0)).cast("bigint").alias("avg_item_price"),
        paid.alias("total_paid_amount"),
        F.coalesce("payment_status", F.lit("Unpaid")).alias("payment_status"),
        F.when(paid == 0, "Not Paid")
        .when(F.col("total_paid_amount") < revenue, "Partial")
        .otherwise("Fully Paid").alias("payment_flag"),
    )


def _safe_ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def mart_daily_revenue(fct_orders: DataFrame, totals: DataFrame, paid: DataFrame) -> DataFrame:
    """Finance mart: one row per calendar day of the order time.

    Payments are booked on the order's day, not the payment's. Averages are
    fractions of exact integer sums.

    The joins leave all rows of an order together, so orders are counted there
    without being shuffled again. Customers are counted on their own.
    """
    t = totals.select(F.col("order_key").alias("_t_order_key"), "total_items")
    p = paid.select(F.col("order_id").alias("_p_order_id"), "total_paid_amount")
    day = F.to_date("order_date").alias("order_date")
    sums = {"_amount": "order_amount", "_paid": "total_paid_amount", "_items": "total_items"}
    per_order = (
        fct_orders.join(t, fct_orders["order_id"] == t["_t_order_key"], "left")
        .join(p, F.col("order_id") == p["_p_order_id"], "left")
        .groupBy(day, "order_id").agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    )
    orders = per_order.groupBy("order_date").agg(F.count("order_id").alias("_orders"),
                                                 *[F.sum(name).alias(name) for name in sums])
    customers = fct_orders.select(day, "customer_key").distinct() \
        .groupBy("order_date").agg(F.count("customer_key").alias("_customers"))
    daily = orders.unionByName(customers, allowMissingColumns=True).groupBy("order_date").agg(
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("bigint").alias("daily_revenue"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("bigint").alias("total_payments_received"),
        F.sum("_orders").alias("total_orders"),
        F.sum("_customers").alias("unique_customers"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("total_items_sold"),
    )
    return daily.select(
        "*",
        _safe_ratio(F.col("daily_revenue"), F.col("total_orders")).alias("avg_order_value"),
        _safe_ratio(F.col("daily_revenue"), F.col("unique_customers")).alias("revenue_per_customer"),
    )


def approx_daily_revenue(fct_orders: DataFrame, totals: DataFrame, paid: DataFrame, lg_entries: int = 13) -> DataFrame:
    """Daily revenue with theta-sketch distinct counts instead of exact ones.

    Exact distinct counts need a shuffle keyed on (day, order) and an
    ``Expand`` for the second count; a sketch holds at most 2 ** ``lg_entries``
    hashes per day and merges map-side, so the cost stays one narrow aggregate
    however many orders a day holds. Counts below that size are exact, larger
    ones are off by about one percent. The sums stay exact.
    """
    t = totals.select(F.col("order_key").alias("_t_order_key"), "total_items")
    p = paid.select(F.col("order_id").alias("_p_order_id"), "total_paid_amount")
    joined = (
        fct_orders.join(t, fct_orders["order_id"] == t["_t_order_key"], "left")
        .join(p, F.col("order_id") == p["_p_order_id"], "left")
    )
    daily = joined.groupBy(F.to_date("order_date").alias("order_date")).agg(
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast("bigint").alias("daily_revenue"),
        F.coalesce(F.sum("total_paid_amount"), F.lit(0)).cast("bigint").alias("total_payments_received"),
        F.theta_sketch_estimate(F.theta_sketch_agg("order_id", lg_entries)).alias("total_orders"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_key", lg_entries)).alias("unique_customers"),
        F.coalesce(F.sum("total_items"), F.lit(0)).cast("bigint").alias("total_items_sold"),
    )
    return daily.select(
        "*",
        _safe_ratio(F.col("daily_revenue"), F.col("total_orders")).alias("avg_order_value"),
        _safe_ratio(F.col("daily_revenue"), F.col("unique_customers")).alias("revenue_per_customer"),
    )


def mart_customer_metrics(dim_customers: DataFrame, fct_orders: DataFrame, totals: DataFrame,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """Customer mart: lifetime value, frequency and recency, customers without orders included.

    Recency is whole 24-hour periods from the last order to ``as_of``'s
    wall-clock time (0 for a customer who never ordered).

    Orders are aggregated per customer key *before* they meet the customer
    dimension, so a reseller holding a large share of all orders is reduced
    by partial aggregation instead of landing in one join task (a left join
    can only split skew on its left side, and here the hot key is on the
    right). The result equals grouping the joined rows: a customer group
    backed by ``k`` identical dimension rows sees each order ``k`` times, so
    sums scale by ``k`` while distinct counts, means and extremes do not.
    """
    t = totals.select(F.col("order_key").alias("_t_order_key"), "total_items")
    # Order keys are hashes of order ids, so a customer has as many of either. The join leaves all rows of an id together.
    per_order = (
        fct_orders.where(F.col("customer_key").isNotNull())
        .join(t, F.col("order_id") == t["_t_order_key"], "left")
        .groupBy("customer_key", "order_id")
        .agg(
            F.sum("total_items").alias("_items"),
            F.sum("order_amount").alias("_amount"),
            F.count("order_amount").alias("_amount_rows"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    per_key = per_order.groupBy(F.col("customer_key").alias("_o_customer_key")).agg(
        F.count(F.lit(1)).alias("_orders"),
        *[F.sum(name).alias(name) for name in ("_items", "_amount", "_amount_rows")],
        F.min("first_order").alias("first_order"),
        F.max("last_order_date").alias("last_order_date"),
    )
    groups = dim_customers.groupBy("customer_sk", "name", "country", "created_at") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    joined = groups.join(per_key, groups["customer_sk"] == per_key["_o_customer_key"], "left")
    return joined.select(
        "customer_sk",
        F.col("name").alias("customer_name"),
        "country",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_items") * F.col("_copies"), F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce(F.col("_amount") * F.col("_copies"), F.lit(0)).cast("bigint").alias("lifetime_value"),
        F.coalesce(F.col("_amount").cast("double") / F.col("_amount_rows"), F.lit(0.0)).cast("double")
        .alias("avg_order_value"),
        F.coalesce("first_order", "created_at").alias("first_order_date"),
        "last_order_date",
        F.coalesce(whole_days_between("last_order_date", lit_wallclock(as_of)), F.lit(0))
        .cast("int").alias("days_since_last_order"),
    )


def mart_product_performance(fct_items: DataFrame, fct_orders: DataFrame, dim_products: DataFrame,
                             dim_variants: DataFrame) -> DataFrame:
    """Product mart: per product, order time and variant price.

    Orphan lines group under NULL product attributes; the order time is the
    full timestamp of the matched order fact.
    """
    items = fct_items.select("order_key", "product_key", "variant_key", "quantity", "unit_price")
    o = fct_orders.select(F.col("order_id").alias("_o_order_id"), F.col("order_date").alias("_o_order_date"))
    # Ids that landed several times would repeat lines; equal dimension rows match once and count as often as they occur.
    p = dim_products.groupBy(F.col("product_sk").alias("_p_product_sk"), F.col("title").alias("_p_title"),
                             F.col("category").alias("_p_category")).agg(F.count(F.lit(1)).alias("_p_copies"))
    v = dim_variants.groupBy(F.col("variant_sk").alias("_v_variant_sk"), F.col("price").alias("_v_price")) \
        .agg(F.count(F.lit(1)).alias("_v_copies"))
    # Orders come last: an id that landed twice repeats lines, and the long keys are gone by then.
    joined = (
        items.join(v, F.col("variant_key") == v["_v_variant_sk"], "left").drop("variant_key", "_v_variant_sk")
        .join(p, F.col("product_key") == p["_p_product_sk"], "left").drop("product_key")
        .withColumn("_copies", F.coalesce("_v_copies", F.lit(1)) * F.coalesce("_p_copies", F.lit(1)))
        .drop("_v_copies", "_p_copies")
        .join(o, F.col("order_key") == o["_o_order_id"], "left")
    )
    group = ["product_key", "order_date", "product_name", "category", "price"]
    # The last join leaves all lines of an order together, so each group's orders are told apart before the shuffle.
    per_order = joined.groupBy(
        F.col("_p_product_sk").alias("product_key"),
        F.col("_o_order_date").alias("order_date"),
        F.col("_p_title").alias("product_name"),
        F.col("_p_category").alias("category"),
        F.col("_v_price").alias("price"),
        "order_key",
    ).agg(
        F.max("_o_order_id").alias("_order"),
        F.sum(F.col("quantity") * F.col("_copies")).alias("_units"),
        F.sum(_line_revenue() * F.col("_copies")).alias("_revenue"),
        F.sum(F.col("unit_price") * F.col("_copies")).alias("_prices"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("_copies"))).alias("_priced"),
    )
    grouped = per_order.groupBy(*group).agg(
        F.count("_order").alias("total_orders"),
        F.sum("_units").alias("total_unit_sold"),
        F.sum("_revenue").alias("total_revenue"),
        F.try_divide(F.sum("_prices").cast("double"), F.sum("_priced").cast("double")).alias("avg_selling_price"),
    )
    return grouped.select(
        "*",
        F.coalesce(
            int_div("total_revenue", "total_unit_sold"),
            F.lit(0),
        ).cast("bigint").alias("revenue_per_unit"),
    )


def mart_shipments(fct_shipments: DataFrame, fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Logistics mart: lead time and speed class per shipment.

    The speed class tests the day difference before NULL becomes 0, so a
    shipment whose order is unknown shows 0 days and ``Delayed``.
    """
    o = fct_orders.select(
        F.col("order_id").alias("_o_order_id"), F.col("customer_key").alias("_o_customer_key"),
        F.col("order_date").alias("_o_order_date"),
    )
    c = dim_customers.select(
        F.col("customer_sk").alias("_c_customer_sk"), F.col("name").alias("customer_name"),
        F.col("country").alias("country"),
    )
    joined = (
        fct_shipments.join(o, fct_shipments["order_id"] == o["_o_order_id"], "left")
        .join(c, F.col("_o_customer_key") == c["_c_customer_sk"], "left")
    )
    days = whole_days_between("_o_order_date", "ship_date")
    return joined.select(
        "shipment_key",
        "shipment_id",
        "order_id",
        "customer_name",
        "country",
        "carrier",
        F.col("status").alias("shipment_status"),
        F.col("ship_date").alias("delivered_date"),
        F.coalesce(days, F.lit(0)).cast("int").alias("shipping_days"),
        F.when(F.col("ship_date").isNull(), "In Transit")
        .when(days <= 2, "Fast")
        .when(days <= 5, "Normal")
        .otherwise("Delayed").alias("delivery_status"),
    )


# Reference SQL (DuckDB) over the fact, dimension and staging relations.
ORDER_ITEM_TOTALS_SQL = """
SELECT order_key, count(*) AS total_items,
       CAST(sum(CAST(quantity AS BIGINT) * unit_price) AS BIGINT) AS order_revenue,
       avg(unit_price) AS avg_item_price
FROM fct_order_items GROUP BY order_key"""

PAYMENTS_BY_STATUS_SQL = """
SELECT order_id, CAST(sum(amount) AS BIGINT) AS total_paid_amount, status AS payment_status
FROM fct_payments GROUP BY order_id, status"""

PAID_TOTALS_SQL = """
SELECT order_id, CAST(sum(amount) AS BIGINT) AS total_paid_amount
FROM fct_payments WHERE status = 'paid' GROUP BY order_id"""

MART_ORDERS_SQL = """
SELECT o.order_key, o.order_id, o.order_date, o.status AS order_status,
       coalesce(c.name, 'Unknown') AS customer_name, coalesce(c.country, 'Unknown') AS country,
       coalesce(t.total_items, 0) AS unique_item_count, coalesce(t.order_revenue, 0) AS order_revenue,
       CASE WHEN coalesce(t.total_items, 0) = 0 THEN 0
            ELSE coalesce(t.order_revenue, 0) // t.total_items END AS avg_item_price,
       coalesce(p.total_paid_amount, 0) AS total_paid_amount,
       coalesce(p.payment_status, 'Unpaid') AS payment_status,
       CASE WHEN coalesce(p.total_paid_amount, 0) = 0 THEN 'Not Paid'
            WHEN p.total_paid_amount < coalesce(t.order_revenue, 0) THEN 'Partial'
            ELSE 'Fully Paid' END AS payment_flag
FROM fct_orders o
LEFT JOIN order_item_totals t ON o.order_id = t.order_key
LEFT JOIN payments_by_status p ON o.order_id = p.order_id
LEFT JOIN dim_customers c ON o.customer_key = c.customer_sk"""

MART_DAILY_REVENUE_SQL = """
SELECT order_date, daily_revenue, total_payments_received, total_orders, unique_customers, total_items_sold,
       CASE WHEN total_orders = 0 THEN 0 ELSE daily_revenue / total_orders END AS avg_order_value,
       CASE WHEN unique_customers = 0 THEN 0 ELSE daily_revenue / unique_customers END AS revenue_per_customer
FROM (
  SELECT CAST(o.order_date AS DATE) AS order_date,
         CAST(coalesce(sum(o.order_amount), 0) AS BIGINT) AS daily_revenue,
         CAST(coalesce(sum(p.total_paid_amount), 0) AS BIGINT) AS total_payments_received,
         count(DISTINCT o.order_id) AS total_orders,
         count(DISTINCT o.customer_key) AS unique_customers,
         CAST(coalesce(sum(t.total_items), 0) AS BIGINT) AS total_items_sold
  FROM fct_orders o
  LEFT JOIN order_item_totals t ON o.order_id = t.order_key
  LEFT JOIN paid_totals p ON o.order_id = p.order_id
  GROUP BY CAST(o.order_date AS DATE))"""

MART_CUSTOMER_METRICS_SQL = """
SELECT customer_sk, name AS customer_name, country, total_orders, total_items, lifetime_value, avg_order_value,
       coalesce(first_order, created_at) AS first_order_date, last_order_date,
       CAST(coalesce(date_sub('day', last_order_date, TIMESTAMP '2024-04-01 00:00:00'), 0) AS INTEGER)
         AS days_since_last_order
FROM (
  SELECT c.customer_sk, c.name, c.country, c.created_at,
         count(DISTINCT o.order_key) AS total_orders,
         CAST(coalesce(sum(t.total_items), 0) AS BIGINT) AS total_items,
         CAST(coalesce(sum(o.order_amount), 0) AS BIGINT) AS lifetime_value,
         coalesce(avg(o.order_amount), 0) AS avg_order_value,
         min(o.order_date) AS first_order, max(o.order_date) AS last_order_date
  FROM dim_customers c
  LEFT JOIN fct_orders o ON c.customer_sk = o.customer_key
  LEFT JOIN order_item_totals t ON o.order_id = t.order_key
  GROUP BY c.customer_sk, c.name, c.country, c.created_at)"""

MART_PRODUCT_PERFORMANCE_SQL = """
SELECT p.product_sk AS product_key, o.order_date, p.title AS product_name, p.category, v.price,
       count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(i.quantity) AS BIGINT) AS total_unit_sold,
       CAST(sum(CAST(i.quantity AS BIGINT) * i.unit_price) AS BIGINT) AS total_revenue,
       avg(i.unit_price) AS avg_selling_price,
       CAST(coalesce(sum(CAST(i.quantity AS BIGINT) * i.unit_price) // nullif(sum(i.quantity), 0), 0) AS BIGINT)
         AS revenue_per_unit
FROM fct_order_items i
LEFT JOIN fct_orders o ON i.order_key = o.order_id
LEFT JOIN dim_products p ON i.product_key = p.product_sk
LEFT JOIN dim_product_variants v ON i.variant_key = v.variant_sk
GROUP BY p.product_sk, o.order_date, p.title, p.category, v.price"""

MART_SHIPMENTS_SQL = """
SELECT s.shipment_key, s.shipment_id, s.order_id, c.name AS customer_name, c.country, s.carrier,
       s.status AS shipment_status, s.ship_date AS delivered_date,
       CAST(coalesce(date_sub('day', o.order_date, s.ship_date), 0) AS INTEGER) AS shipping_days,
       CASE WHEN s.ship_date IS NULL THEN 'In Transit'
            WHEN date_sub('day', o.order_date, s.ship_date) <= 2 THEN 'Fast'
            WHEN date_sub('day', o.order_date, s.ship_date) <= 5 THEN 'Normal'
            ELSE 'Delayed' END AS delivery_status
FROM fct_shipments s
LEFT JOIN fct_orders o ON s.order_id = o.order_id
LEFT JOIN dim_customers c ON o.customer_key = c.customer_sk"""
