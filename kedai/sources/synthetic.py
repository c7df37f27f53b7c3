"""Synthetic raw rows for all seven tables, drawn from value ranges.

Rows are generated by ``spark.range`` on the executors, never on the driver.
Every value is a deterministic draw ``pmod(xxhash64(seed, column, id), width)``
of the row id, so a table's content depends only on (n, seed), not on how
many partitions produce it. Ids are drawn with replacement, as an OLTP seed
does, so they collide; foreign keys are drawn independently of their parents,
so orphans occur. Times fall on 2024-01-01 plus 0-90 days, 0-23 hours and
0-59 minutes; money is whole, except tax, which is 7% of the unit price
truncated to cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.schemas import BRONZE_SCHEMAS, business_columns
from kedai.session import UTC, lit_instant

EVENT_START = dt.datetime(2024, 1, 1, tzinfo=UTC)

COUNTRIES = ["SG", "MY", "ID", "TH"]
CUSTOMER_STATUSES = ["active", "inactive"]
CATEGORIES = ["Electronics", "Accessories", "Audio", "Storage"]
ORDER_STATUSES = ["paid", "pending", "cancelled"]
CURRENCIES = ["SGD", "MYR", "IDR", "THB"]
PAYMENT_METHODS = ["CreditCard", "EWallet", "PayNow", "PayLater"]
PAYMENT_STATUSES = ["paid", "pending", "failed", "refunded"]
SERVICES = ["Standard", "Express"]
SHIPMENT_STATUSES = ["processing", "shipped"]

# Invented word lists for names, products and companies.
FIRST_NAMES = ["Aisha", "Budi", "Chen", "Dewi", "Farid", "Hana", "Imran", "Kai", "Lina", "Minh", "Nur", "Priya",
               "Rafi", "Siti", "Tan", "Wei"]
LAST_NAMES = ["Abdullah", "Chua", "Halim", "Kumar", "Lim", "Nguyen", "Ong", "Pratama", "Rahman", "Santos",
              "Tan", "Wong"]
PRODUCT_WORDS = ["Nimbus", "Vector", "Pulse", "Orbit", "Quartz", "Echo", "Flux", "Aero"]
PRODUCT_KINDS = ["Earbuds", "Charger", "Cable", "Speaker", "Drive", "Monitor", "Keyboard", "Mouse"]
COMPANIES = ["Larkspur Labs", "Tidewell", "Corvane", "Meridex", "Sunbird Audio", "Ironleaf", "Kestrel Data"]
CARRIERS = ["SwiftPost", "Harbor Express", "Lintas Kargo", "Mekong Freight", "RedLine Couriers"]


def draw(seed: int, column: str, width: int, salt: str = "") -> Column:
    """A deterministic draw in [0, width) from the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(column + salt), F.col("id")), F.lit(width))


def between(seed: int, column: str, low: int, high: int) -> Column:
    return draw(seed, column, high - low + 1) + F.lit(low)


def pick(seed: int, column: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, column, len(values)) + 1).cast("int"))


def event_time(seed: int, column: str) -> Column:
    minutes = draw(seed, column, 91 * 24 * 60)
    return F.timestamp_seconds(F.unix_seconds(lit_instant(EVENT_START)) + minutes * 60)


def money(c: Column) -> Column:
    return c.cast("decimal(12,2)")


def upper_hex(seed: int, column: str, digits: int) -> Column:
    return F.lpad(F.upper(F.hex(draw(seed, column, 16 ** digits))), digits, "0")


def ean13(seed: int, column: str) -> Column:
    """Twelve drawn digits and their EAN-13 check digit."""
    body = F.lpad(draw(seed, column, 10 ** 12).cast("string"), 12, "0")
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.lit(12)), F.lit(0),
        lambda acc, i: acc + F.substring(body, i, 1).cast("int") * F.when(i % 2 == 1, 1).otherwise(3),
    )
    return F.concat(body, ((F.lit(10) - weighted % 10) % 10).cast("string"))


def _finish(df: DataFrame, table: str) -> DataFrame:
    schema = BRONZE_SCHEMAS[table]
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in business_columns(table)])


def generate_customers(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    first, last = pick(seed, "first", FIRST_NAMES), pick(seed, "last", LAST_NAMES)
    df = spark.range(n).select(
        between(seed, "customer_id", 1, 50_000).alias("customer_id"),
        F.lower(F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.com"))).alias("email"),
        F.concat_ws(" ", first, last).alias("name"),
        pick(seed, "country", COUNTRIES).alias("country"),
        event_time(seed, "created_at").alias("created_at"),
        pick(seed, "status", CUSTOMER_STATUSES).alias("status"),
    )
    return _finish(df, "customers_raw")


def generate_products(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    df = spark.range(n).select(
        between(seed, "product_id", 1_000, 30_000).alias("product_id"),
        F.concat_ws(" ", pick(seed, "word", PRODUCT_WORDS), pick(seed, "kind", PRODUCT_KINDS),
                    between(seed, "model", 1, 99).cast("string")).alias("title"),
        pick(seed, "category", CATEGORIES).alias("category"),
        pick(seed, "brand", COMPANIES).alias("brand"),
        F.lit(True).alias("active"),
        event_time(seed, "created_at").alias("created_at"),
    )
    return _finish(df, "products_raw")


def generate_variants(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    price = between(seed, "price", 5, 500)
    df = spark.range(n).select(
        between(seed, "variant_id", 2_000, 80_000).alias("variant_id"),
        between(seed, "product_id", 1_000, 30_000).alias("product_id"),
        F.concat(F.lit("SKU-"), upper_hex(seed, "sku", 8)).alias("sku"),
        ean13(seed, "barcode").alias("barcode"),
        money(price).alias("price"),
        money(draw(seed, "cost", 1_000_000) % price + 1).alias("cost"),
        F.lit(True).alias("active"),
    )
    return _finish(df, "product_variants_raw")


def generate_orders(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    df = spark.range(n).select(
        between(seed, "order_id", 1, 50_000).alias("order_id"),
        between(seed, "channel_id", 1, 8).alias("channel_id"),
        between(seed, "customer_id", 1, 50_000).alias("customer_id"),
        event_time(seed, "order_ts").alias("order_ts"),
        pick(seed, "status", ORDER_STATUSES).alias("status"),
        pick(seed, "currency", CURRENCIES).alias("currency"),
        money(between(seed, "total_amount", 10, 100_000)).alias("total_amount"),
    )
    return _finish(df, "orders_raw")


def generate_order_items(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    product = between(seed, "product_id", 1, 30_000)
    qty = between(seed, "qty", 1, 5)
    unit = money(between(seed, "unit_price", 5, 500))
    discount = money(between(seed, "discount", 0, 5))
    tax = (F.floor(unit * 7) / 100).cast("decimal(12,2)")
    df = spark.range(n).select(
        between(seed, "order_item_id", 1, 1_000_000).alias("order_item_id"),
        between(seed, "order_id", 1, 50_000).alias("order_id"),
        product.alias("product_id"),
        (product * 10 + between(seed, "variant", 1, 3)).alias("variant_id"),
        qty.alias("qty"),
        unit.alias("unit_price"),
        discount.alias("discount"),
        tax.alias("tax"),
        money(qty * (unit - discount) + tax).alias("line_amount"),
        event_time(seed, "created_at").alias("created_at"),
    )
    return _finish(df, "order_items_raw")


def generate_payments(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    df = spark.range(n).select(
        between(seed, "payment_id", 1, 1_000_000).alias("payment_id"),
        between(seed, "order_id", 1, 50_000).alias("order_id"),
        pick(seed, "method", PAYMENT_METHODS).alias("method"),
        money(between(seed, "amount", 10, 100_000)).alias("amount"),
        pick(seed, "status", PAYMENT_STATUSES).alias("status"),
        event_time(seed, "paid_ts").alias("paid_ts"),
    )
    return _finish(df, "payments_raw")


def generate_shipments(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    df = spark.range(n).select(
        between(seed, "shipment_id", 1, 1_000_000).alias("shipment_id"),
        between(seed, "order_id", 1, 50_000).alias("order_id"),
        pick(seed, "carrier", CARRIERS).alias("carrier"),
        pick(seed, "service", SERVICES).alias("service"),
        F.concat(F.lit("TRK-"), upper_hex(seed, "tracking_no", 10)).alias("tracking_no"),
        event_time(seed, "shipped_ts").alias("shipped_ts"),
        pick(seed, "status", SHIPMENT_STATUSES).alias("status"),
    )
    return _finish(df, "shipments_raw")


GENERATORS = {
    "customers_raw": generate_customers,
    "products_raw": generate_products,
    "product_variants_raw": generate_variants,
    "orders_raw": generate_orders,
    "order_items_raw": generate_order_items,
    "payments_raw": generate_payments,
    "shipments_raw": generate_shipments,
}


def generate_all(spark: SparkSession, sizes: dict[str, int], seed: int = 7) -> dict[str, DataFrame]:
    """Synthetic business rows for each table in ``sizes``."""
    return {name: GENERATORS[name](spark, n, seed) for name, n in sizes.items()}
