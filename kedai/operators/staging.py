"""Staging models: type and tidy each raw table, one output row per raw row.

Staging never filters, joins or deduplicates: repeated ids and NULL ids are
kept so that the checks can see them. Each model drops the landing envelope,
turns UTC instants into UTC wall-clock times (``timestamp_ntz``), rounds money
half away from zero to whole numbers and ends with ``load_ts``, the run's
as-of instant. All models are narrow projections, so a staging layer is one
scan per table with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from kedai.session import AS_OF

STAGING_TABLES = [
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_product_variants",
    "stg_payments",
    "stg_shipments",
]


def _load_ts(as_of: dt.datetime) -> str:
    return f"TIMESTAMP '{as_of.astimezone(dt.timezone.utc).isoformat()}' AS load_ts"


# Each model is one projection written as Spark SQL expressions; the
# expressions spell out the rules: TRIM removes spaces only, ROUND on a
# decimal rounds half away from zero, and a timestamp cast to TIMESTAMP_NTZ
# gives its wall-clock time in the session zone (UTC).
def _blank_to_null(c: str) -> str:
    return f"NULLIF(TRIM({c}), '') AS {c}"


def stg_customers(raw: DataFrame, as_of: dt.datetime = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customers: email lower-cased (not trimmed); name, country, status blank to NULL.

    ``keep`` appends raw columns unchanged (for instance the landing batch
    columns a history replay orders by).
    """
    return raw.selectExpr(
        "CAST(customer_id AS BIGINT) AS customer_id",
        "LOWER(email) AS email",
        _blank_to_null("name"),
        _blank_to_null("country"),
        "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
        _blank_to_null("status"),
        _load_ts(as_of),
        *keep,
    )


def stg_orders(raw: DataFrame, as_of: dt.datetime = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order headers: customer id widened, status and currency blank to NULL, total rounded."""
    return raw.selectExpr(
        "CAST(order_id AS BIGINT) AS order_id",
        "CAST(customer_id AS BIGINT) AS customer_id",
        "CAST(channel_id AS INT) AS channel_id",
        "CAST(order_ts AS TIMESTAMP_NTZ) AS order_at",
        _blank_to_null("status"),
        _blank_to_null("currency"),
        "CAST(ROUND(total_amount, 0) AS BIGINT) AS total_amount",
        _load_ts(as_of),
        *keep,
    )


def stg_order_items(raw: DataFrame, as_of: dt.datetime = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with whole-number money; ``total_price`` is the rounded line amount."""
    return raw.selectExpr(
        "CAST(order_item_id AS BIGINT) AS order_item_id",
        "CAST(order_id AS BIGINT) AS order_id",
        "CAST(product_id AS BIGINT) AS product_id",
        "CAST(variant_id AS BIGINT) AS variant_id",
        "CAST(qty AS INT) AS quantity",
        "CAST(ROUND(unit_price, 0) AS INT) AS unit_price",
        "CAST(ROUND(discount, 0) AS INT) AS discount",
        "CAST(ROUND(tax, 0) AS INT) AS tax",
        "CAST(ROUND(line_amount, 0) AS INT) AS total_price",
        "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
        _load_ts(as_of),
        *keep,
    )


def stg_products(raw: DataFrame, as_of: dt.datetime = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue entries: title, category, brand trimmed; an empty result stays empty."""
    return raw.selectExpr(
        "CAST(product_id AS BIGINT) AS product_id",
        "TRIM(title) AS title",
        "TRIM(category) AS category",
        "TRIM(brand) AS brand",
        "CAST(active AS BOOLEAN) AS active",
        "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
        _load_ts(as_of),
        *keep,
    )


def stg_product_variants(raw: DataFrame, as_of: dt.datetime = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Variants: SKU and barcode trimmed, price and cost rounded to whole numbers."""
    return raw.selectExpr(
        "CAST(variant_id AS BIGINT) AS variant_id",
        "CAST(product_id AS BIGINT) AS product_id",
        "TRIM(sku) AS sku",
        "TRIM(barcode) AS barcode",
        "CAST(ROUND(price, 0) AS INT) AS price",
        "CAST(ROUND(cost, 0) AS INT) AS cost",
        "CAST(active AS BOOLEAN) AS active",
        _load_ts(as_of),
        *keep,
    )


def stg_payments(raw: DataFrame, as_of: dt.datetime = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payment attempts: method and status trimmed (case kept), amount rounded."""
    return raw.selectExpr(
        "CAST(payment_id AS BIGINT) AS payment_id",
        "CAST(order_id AS BIGINT) AS order_id",
        "TRIM(method) AS payment_method",
        "CAST(ROUND(amount, 0) AS INT) AS amount",
        "CAST(paid_ts AS TIMESTAMP_NTZ) AS paid_at",
        "TRIM(status) AS status",
        _load_ts(as_of),
        *keep,
    )


def stg_shipments(raw: DataFrame, as_of: dt.datetime = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shipments: text fields trimmed (empty kept), ship time as wall-clock time."""
    return raw.selectExpr(
        "CAST(shipment_id AS BIGINT) AS shipment_id",
        "CAST(order_id AS BIGINT) AS order_id",
        "TRIM(carrier) AS carrier",
        "TRIM(service) AS service",
        "TRIM(tracking_no) AS tracking_number",
        "TRIM(status) AS status",
        "CAST(shipped_ts AS TIMESTAMP_NTZ) AS shipped_at",
        _load_ts(as_of),
        *keep,
    )


STAGING_MODELS = {
    "stg_customers": ("customers_raw", stg_customers),
    "stg_orders": ("orders_raw", stg_orders),
    "stg_order_items": ("order_items_raw", stg_order_items),
    "stg_products": ("products_raw", stg_products),
    "stg_product_variants": ("product_variants_raw", stg_product_variants),
    "stg_payments": ("payments_raw", stg_payments),
    "stg_shipments": ("shipments_raw", stg_shipments),
}


def build_staging(raw: dict[str, DataFrame], as_of: dt.datetime = AS_OF) -> dict[str, DataFrame]:
    """All seven staging models from a mapping of raw table name to DataFrame."""
    return {name: model(raw[source], as_of) for name, (source, model) in STAGING_MODELS.items()}


# Reference SQL (DuckDB) for each staging model over views named as the raw
# tables, used by the tests as an independent statement of the same result.
_LOAD_TS = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

STG_CUSTOMERS_SQL = f"""
SELECT customer_id, lower(email) AS email, nullif(trim(name, ' '), '') AS name,
       nullif(trim(country, ' '), '') AS country, timezone('UTC', created_at) AS created_at,
       nullif(trim(status, ' '), '') AS status, {_LOAD_TS} AS load_ts
FROM customers_raw"""

STG_ORDERS_SQL = f"""
SELECT order_id, CAST(customer_id AS BIGINT) AS customer_id, channel_id,
       timezone('UTC', order_ts) AS order_at, nullif(trim(status, ' '), '') AS status,
       nullif(trim(currency, ' '), '') AS currency, CAST(round(total_amount) AS BIGINT) AS total_amount,
       {_LOAD_TS} AS load_ts
FROM orders_raw"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, variant_id, qty AS quantity,
       CAST(round(unit_price) AS INTEGER) AS unit_price, CAST(round(discount) AS INTEGER) AS discount,
       CAST(round(tax) AS INTEGER) AS tax, CAST(round(line_amount) AS INTEGER) AS total_price,
       timezone('UTC', created_at) AS created_at, {_LOAD_TS} AS load_ts
FROM order_items_raw"""

STG_PRODUCTS_SQL = f"""
SELECT product_id, trim(title, ' ') AS title, trim(category, ' ') AS category, trim(brand, ' ') AS brand,
       active, timezone('UTC', created_at) AS created_at, {_LOAD_TS} AS load_ts
FROM products_raw"""

STG_PRODUCT_VARIANTS_SQL = f"""
SELECT variant_id, product_id, trim(sku, ' ') AS sku, trim(barcode, ' ') AS barcode,
       CAST(round(price) AS INTEGER) AS price, CAST(round(cost) AS INTEGER) AS cost, active,
       {_LOAD_TS} AS load_ts
FROM product_variants_raw"""

STG_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, trim(method, ' ') AS payment_method, CAST(round(amount) AS INTEGER) AS amount,
       timezone('UTC', paid_ts) AS paid_at, trim(status, ' ') AS status, {_LOAD_TS} AS load_ts
FROM payments_raw"""

STG_SHIPMENTS_SQL = f"""
SELECT shipment_id, order_id, trim(carrier, ' ') AS carrier, trim(service, ' ') AS service,
       trim(tracking_no, ' ') AS tracking_number, trim(status, ' ') AS status,
       timezone('UTC', shipped_ts) AS shipped_at, {_LOAD_TS} AS load_ts
FROM shipments_raw"""

STAGING_SQL = {
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_product_variants": STG_PRODUCT_VARIANTS_SQL,
    "stg_payments": STG_PAYMENTS_SQL,
    "stg_shipments": STG_SHIPMENTS_SQL,
}


def staging_ctes() -> str:
    """A WITH-list defining every staging model, for composing reference SQL."""
    return ",\n".join(f"{name} AS ({sql})" for name, sql in STAGING_SQL.items())
