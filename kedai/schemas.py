"""Declared schemas of the landing (bronze) tables and the quarantine ledgers.

Bronze is never schema-inferred: readers of CSV and landing files use these
declarations, and the schema-compliance KPI measures stored tables against
them. Every column is nullable; no key is enforced at landing.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# The landing envelope every raw table ends with.
ENVELOPE = [
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_batch_id", T.StringType()),
    T.StructField("_op", T.StringType()),
    T.StructField("_ts", T.TimestampType()),
    T.StructField("_deleted", T.BooleanType()),
]
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE]


def _raw(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + ENVELOPE)


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "customers_raw": _raw(
        ("customer_id", T.LongType()), ("email", T.StringType()), ("name", T.StringType()),
        ("country", T.StringType()), ("created_at", T.TimestampType()), ("status", T.StringType()),
    ),
    "products_raw": _raw(
        ("product_id", T.LongType()), ("title", T.StringType()), ("category", T.StringType()),
        ("brand", T.StringType()), ("active", T.BooleanType()), ("created_at", T.TimestampType()),
    ),
    "product_variants_raw": _raw(
        ("variant_id", T.LongType()), ("product_id", T.LongType()), ("sku", T.StringType()),
        ("barcode", T.StringType()), ("price", MONEY), ("cost", MONEY), ("active", T.BooleanType()),
    ),
    "orders_raw": _raw(
        ("order_id", T.LongType()), ("channel_id", T.IntegerType()), ("customer_id", T.IntegerType()),
        ("order_ts", T.TimestampType()), ("status", T.StringType()), ("currency", T.StringType()),
        ("total_amount", MONEY),
    ),
    "order_items_raw": _raw(
        ("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("variant_id", T.LongType()), ("qty", T.IntegerType()), ("unit_price", MONEY),
        ("discount", MONEY), ("tax", MONEY), ("line_amount", MONEY), ("created_at", T.TimestampType()),
    ),
    "payments_raw": _raw(
        ("payment_id", T.LongType()), ("order_id", T.LongType()), ("method", T.StringType()),
        ("amount", MONEY), ("status", T.StringType()), ("paid_ts", T.TimestampType()),
    ),
    "shipments_raw": _raw(
        ("shipment_id", T.LongType()), ("order_id", T.LongType()), ("carrier", T.StringType()),
        ("service", T.StringType()), ("tracking_no", T.StringType()), ("shipped_ts", T.TimestampType()),
        ("status", T.StringType()),
    ),
}

RAW_TABLES = list(BRONZE_SCHEMAS)

# Natural id of each raw table.
RAW_IDS = {
    "customers_raw": "customer_id",
    "products_raw": "product_id",
    "product_variants_raw": "variant_id",
    "orders_raw": "order_id",
    "order_items_raw": "order_item_id",
    "payments_raw": "payment_id",
    "shipments_raw": "shipment_id",
}


def business_columns(table: str) -> list[str]:
    """The raw table's columns without the landing envelope."""
    return [f.name for f in BRONZE_SCHEMAS[table].fields if f.name not in ENVELOPE_COLUMNS]


# Columns every quarantine ledger starts with.
LEDGER_HEAD = [
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("quarantine_reason", T.StringType()),
    T.StructField("source_layer", T.StringType()),
    T.StructField("scan_batch_id", T.StringType()),
]


def _ledger(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(LEDGER_HEAD + [T.StructField(n, t) for n, t in fields])


LEDGER_SCHEMAS: dict[str, T.StructType] = {
    "customers_qt": _ledger(
        ("customer_id", T.LongType()), ("email", T.StringType()), ("customer_name", T.StringType()),
        ("country", T.StringType()), ("created_at", T.TimestampType()), ("status", T.StringType()),
    ),
    "products_qt": _ledger(
        ("product_id", T.LongType()), ("title", T.StringType()), ("category", T.StringType()),
        ("brand", T.StringType()), ("active", T.BooleanType()),
    ),
    "product_variants_qt": _ledger(
        ("variant_id", T.LongType()), ("product_id", T.LongType()), ("sku", T.StringType()),
        ("price", MONEY), ("active", T.BooleanType()),
    ),
    "orders_qt": _ledger(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("currency", T.StringType()),
        ("status", T.StringType()), ("order_ts", T.TimestampType()), ("total_amount", MONEY),
    ),
    "order_items_qt": _ledger(
        ("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("qty", T.IntegerType()), ("unit_price", MONEY), ("discount", MONEY), ("tax", MONEY),
        ("line_amount", MONEY),
    ),
    "payments_qt": _ledger(
        ("payment_id", T.LongType()), ("order_id", T.LongType()), ("method", T.StringType()),
        ("amount", MONEY), ("status", T.StringType()), ("paid_ts", T.TimestampType()),
    ),
    "shipments_qt": _ledger(
        ("shipment_id", T.LongType()), ("order_id", T.LongType()), ("carrier", T.StringType()),
        ("service", T.StringType()), ("tracking_no", T.StringType()), ("shipped_ts", T.TimestampType()),
        ("status", T.StringType()),
    ),
}

# Which ledger each raw table's quarantined rows go to.
LEDGER_OF = {
    "customers_raw": "customers_qt",
    "products_raw": "products_qt",
    "product_variants_raw": "product_variants_qt",
    "orders_raw": "orders_qt",
    "order_items_raw": "order_items_qt",
    "payments_raw": "payments_qt",
    "shipments_raw": "shipments_qt",
}
