"""Quarantine rules for every layer.

Quarantine *copies* rows; later layers still read the unfiltered tables. Only
``purge_quarantined`` removes rows; a stored fact loses them by their keys.

* Bronze: one ledger row per raw row **and broken rule**, stamped with the
  scan time, the reason, the layer and a scan batch id. All rules of a table
  are evaluated in a single scan: the rows failing any rule are filtered first
  (the filter reaches the Parquet reader), then an array of the reasons that
  hold is exploded, so a row breaking two rules yields two ledger rows.
* Staging: each failing row once, with all its staged columns.
* Warehouse: each failing row once, followed by a constant reason, the scan
  time and the model's name.

A rule whose test is NULL is not broken: a NULL amount escapes ``amount < 0``
and a NULL status escapes a list test.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions import is_blank
from kedai.schemas import LEDGER_SCHEMAS, MONEY
from kedai.session import AS_OF, lit_instant

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
Rule = tuple[str, Column]


def new_scan_batch_id() -> str:
    """A fresh identifier for one quarantine scan."""
    return str(uuid.uuid4())


def tag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows of ``df`` once per rule that holds, with a ``quarantine_reason`` column.

    One pass over the input: a filter on the OR of the rules, then an explode
    of the reasons that hold. The OR is left bare (a NULL rule counts as not
    broken because the filter drops NULL), so when every rule is a plain
    comparison or NULL test, Parquet receives the whole disjunction and skips
    row groups whose statistics show no possible violation (rules that test
    trimmed text, as the customer shell rule does, keep the filter in Spark).
    """
    any_rule = None
    for _, pred in rules:
        any_rule = pred if any_rule is None else any_rule | pred
    reasons = F.array_compact(F.array(*[F.when(pred, F.lit(reason)) for reason, pred in rules]))
    return df.filter(any_rule).select("*", F.explode(reasons).alias("quarantine_reason"))


def _out_of_range(ts: str, as_of: dt.datetime, days_ahead: int) -> Column:
    latest = as_of + dt.timedelta(days=days_ahead)
    return (F.col(ts) < lit_instant(EPOCH)) | (F.col(ts) > lit_instant(latest))


def _stamp(tagged: DataFrame, ledger: str, layer: str, as_of: dt.datetime, batch_id: str,
           columns: Sequence[Column]) -> DataFrame:
    """Ledger layout: scan time, reason, layer, batch id, then business columns."""
    schema = LEDGER_SCHEMAS[ledger]
    out = tagged.select(
        lit_instant(as_of).alias("snapshot_ts"),
        F.col("quarantine_reason"),
        F.lit(layer).alias("source_layer"),
        F.lit(batch_id).alias("scan_batch_id"),
        *columns,
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Bronze rule sets --------------------------------------------------------------
def customer_rules(as_of: dt.datetime = AS_OF) -> list[Rule]:
    return [
        ("totally_empty_row", F.col("customer_id").isNull() & is_blank("name") & is_blank("email")
         & is_blank("country")),
        ("created_at_out_of_range", _out_of_range("created_at", as_of, 1)),
    ]


def order_rules(as_of: dt.datetime = AS_OF) -> list[Rule]:
    return [
        ("order_id_null", F.col("order_id").isNull()),
        ("customer_id_null", F.col("customer_id").isNull()),
        ("order_ts_out_of_range", _out_of_range("order_ts", as_of, 1)),
        ("total_amount_implausible", F.col("total_amount") > F.lit(1_000_000_000)),
    ]


def order_item_rules() -> list[Rule]:
    qty = F.col("qty")
    return [
        ("order_item_id_null", F.col("order_item_id").isNull()),
        ("qty_implausible", qty.isNull() | (qty < 0) | (qty > 10_000)),
        ("unit_price_implausible", (F.col("unit_price") < 0) | (F.col("unit_price") > F.lit(100_000_000))),
        ("line_amount_implausible", (F.col("line_amount") < 0) | (F.col("line_amount") > F.lit(1_000_000_000))),
    ]


def payment_rules(as_of: dt.datetime = AS_OF) -> list[Rule]:
    return [
        ("payment_id_null", F.col("payment_id").isNull()),
        ("order_id_null", F.col("order_id").isNull()),
        ("amount_implausible", (F.col("amount") < 0) | (F.col("amount") > F.lit(1_000_000_000))),
        ("paid_ts_out_of_range", _out_of_range("paid_ts", as_of, 1)),
    ]


def product_rules(columns: Sequence[str]) -> list[Rule]:
    rules = [
        ("product_id_null", F.col("product_id").isNull()),
        ("totally_empty_product", F.col("product_id").isNull() & is_blank("title") & is_blank("category")
         & is_blank("brand")),
    ]
    if "price" in columns:
        rules.append(("price_implausible", (F.col("price") < 0) | (F.col("price") > F.lit(1_000_000_000))))
    return rules


def variant_rules() -> list[Rule]:
    return [
        ("variant_id_null", F.col("variant_id").isNull()),
        ("product_id_null", F.col("product_id").isNull()),
        ("totally_empty_variant", F.col("variant_id").isNull() & F.col("product_id").isNull() & is_blank("sku")),
        ("variant_price_implausible", (F.col("price") < 0) | (F.col("price") > F.lit(1_000_000_000))),
    ]


def shipment_rules(as_of: dt.datetime = AS_OF) -> list[Rule]:
    return [
        ("shipment_id_null", F.col("shipment_id").isNull()),
        ("order_id_null", F.col("order_id").isNull()),
        ("shipped_ts_out_of_range", _out_of_range("shipped_ts", as_of, 7)),
    ]


def quarantine_bronze_customers(raw: DataFrame, as_of: dt.datetime = AS_OF,
                                batch_id: str | None = None) -> DataFrame:
    """Customer shells and impossible creation times, for ``customers_qt``."""
    tagged = tag_violations(raw, customer_rules(as_of))
    return _stamp(tagged, "customers_qt", "bronze", as_of, batch_id or new_scan_batch_id(), [
        "customer_id", "email", F.col("name").alias("customer_name"), "country", "created_at", "status"])


def quarantine_bronze_orders(raw: DataFrame, as_of: dt.datetime = AS_OF,
                             batch_id: str | None = None) -> DataFrame:
    """Order headers with missing ids, impossible times or implausible totals."""
    tagged = tag_violations(raw, order_rules(as_of))
    return _stamp(tagged, "orders_qt", "bronze", as_of, batch_id or new_scan_batch_id(), [
        "order_id", "customer_id", "currency", "status", "order_ts", "total_amount"])


def quarantine_bronze_order_items(raw: DataFrame, as_of: dt.datetime = AS_OF,
                                  batch_id: str | None = None) -> DataFrame:
    """Order lines with missing ids or implausible quantity, price or amount."""
    tagged = tag_violations(raw, order_item_rules())
    return _stamp(tagged, "order_items_qt", "bronze", as_of, batch_id or new_scan_batch_id(), [
        "order_item_id", "order_id", "product_id", "qty", "unit_price", "discount", "tax", "line_amount"])


def quarantine_bronze_payments(raw: DataFrame, as_of: dt.datetime = AS_OF,
                               batch_id: str | None = None) -> DataFrame:
    """Payments with missing ids, implausible amounts or impossible times."""
    tagged = tag_violations(raw, payment_rules(as_of))
    return _stamp(tagged, "payments_qt", "bronze", as_of, batch_id or new_scan_batch_id(), [
        "payment_id", "order_id", "method", "amount", "status", "paid_ts"])


def quarantine_bronze_products(raw: DataFrame, as_of: dt.datetime = AS_OF,
                               batch_id: str | None = None) -> DataFrame:
    """Catalogue rows with missing ids or no content (a price rule when a price exists)."""
    tagged = tag_violations(raw, product_rules(raw.columns))
    return _stamp(tagged, "products_qt", "bronze", as_of, batch_id or new_scan_batch_id(), [
        "product_id", "title", "category", "brand", "active"])


def quarantine_bronze_product_variants(raw: DataFrame, as_of: dt.datetime = AS_OF,
                                       batch_id: str | None = None) -> DataFrame:
    """Variants with missing ids, no content or implausible prices."""
    tagged = tag_violations(raw, variant_rules())
    return _stamp(tagged, "product_variants_qt", "bronze", as_of, batch_id or new_scan_batch_id(), [
        "variant_id", "product_id", "sku", "price", "active"])


def quarantine_bronze_shipments(raw: DataFrame, as_of: dt.datetime = AS_OF,
                                batch_id: str | None = None) -> DataFrame:
    """Shipments with missing ids or ship times outside the plausible window."""
    tagged = tag_violations(raw, shipment_rules(as_of))
    return _stamp(tagged, "shipments_qt", "bronze", as_of, batch_id or new_scan_batch_id(), [
        "shipment_id", "order_id", "carrier", "service", "tracking_no", "shipped_ts", "status"])


BRONZE_QUARANTINE = {
    "customers_raw": quarantine_bronze_customers,
    "products_raw": quarantine_bronze_products,
    "product_variants_raw": quarantine_bronze_product_variants,
    "orders_raw": quarantine_bronze_orders,
    "order_items_raw": quarantine_bronze_order_items,
    "payments_raw": quarantine_bronze_payments,
    "shipments_raw": quarantine_bronze_shipments,
}


# Staging copies ----------------------------------------------------------------
ORDER_STATUSES = ("created", "paid", "shipped", "cancelled")
PAYMENT_STATUSES = ("paid", "pending", "failed", "refunded")
PAYMENT_METHODS = ("CreditCard", "EWallet", "PayNow", "PayLater")


def _any_null(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def quarantine_stg_customers(stg: DataFrame) -> DataFrame:
    """Staged customers with a missing field or an email without ``@``."""
    return stg.filter(
        _any_null("customer_id", "email", "name", "country", "created_at", "status")
        | ~F.col("email").contains("@")
    )


def quarantine_stg_orders(stg: DataFrame, statuses: Sequence[str] = ORDER_STATUSES) -> DataFrame:
    """Staged orders with a missing field, a negative total or an unknown status."""
    return stg.filter(
        _any_null("order_id", "customer_id", "channel_id", "order_at", "currency")
        | (F.col("total_amount") < 0)
        | ~F.col("status").isin(*statuses)
    )


def quarantine_stg_order_items(stg: DataFrame) -> DataFrame:
    """Staged lines with a missing id or time, non-positive quantity or negative money."""
    return stg.filter(
        _any_null("order_item_id", "order_id", "product_id", "variant_id", "created_at")
        | (F.col("quantity") <= 0)
        | (F.col("unit_price") < 0) | (F.col("discount") < 0) | (F.col("tax") < 0)
        | (F.col("total_price") < 0)
    )


def quarantine_stg_payments(stg: DataFrame, statuses: Sequence[str] = PAYMENT_STATUSES,
                            methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Staged payments with a missing field, negative amount, or unknown status or method."""
    return stg.filter(
        _any_null("payment_id", "order_id", "paid_at", "status")
        | (F.col("amount") < 0)
        | ~F.col("status").isin(*statuses)
        | ~F.col("payment_method").isin(*methods)
    )


def quarantine_stg_products(stg: DataFrame) -> DataFrame:
    """Staged products with a missing field (an empty string is not missing)."""
    return stg.filter(_any_null("product_id", "title", "category", "brand", "active"))


def quarantine_stg_product_variants(stg: DataFrame) -> DataFrame:
    """Staged variants with a missing field or negative price or cost."""
    return stg.filter(
        _any_null("variant_id", "product_id", "sku", "barcode", "active")
        | (F.col("price") < 0) | (F.col("cost") < 0)
    )


def quarantine_stg_shipments(stg: DataFrame) -> DataFrame:
    """Staged shipments with any missing field."""
    return stg.filter(
        _any_null("shipment_id", "order_id", "carrier", "service", "status", "tracking_number", "shipped_at")
    )


STAGING_QUARANTINE = {
    "quarantine_stg_customers": ("stg_customers", quarantine_stg_customers),
    "quarantine_stg_orders": ("stg_orders", quarantine_stg_orders),
    "quarantine_stg_order_items": ("stg_order_items", quarantine_stg_order_items),
    "quarantine_stg_payments": ("stg_payments", quarantine_stg_payments),
    "quarantine_stg_products": ("stg_products", quarantine_stg_products),
    "quarantine_stg_product_variants": ("stg_product_variants", quarantine_stg_product_variants),
    "quarantine_stg_shipments": ("stg_shipments", quarantine_stg_shipments),
}


# Warehouse copies --------------------------------------------------------------
def _tagged_copy(df: DataFrame, condition: Column, reason: str, model: str,
                 as_of: dt.datetime) -> DataFrame:
    return df.filter(condition).select(
        "*",
        F.lit(reason).alias("quarantine_reason"),
        lit_instant(as_of).alias("quarantine_ts"),
        F.lit(model).alias("source_model"),
    )


def quarantine_dim_customers(dim: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(dim, _any_null("customer_sk", "customer_id", "email") | ~F.col("email").contains("@"),
                        "invalid_customer_record", "dim_customers", as_of)


def quarantine_dim_dates(dim: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(dim, _any_null("date_day", "year", "month"), "invalid_date_record", "dim_date", as_of)


def quarantine_dim_products(dim: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(dim, _any_null("product_sk", "product_id", "title"),
                        "invalid_product_record", "dim_products", as_of)


def quarantine_dim_product_variants(dim: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(dim, _any_null("variant_sk", "product_sk", "price"),
                        "invalid_product_variant_record", "dim_product_variants", as_of)


def quarantine_fct_orders(fact: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(fact, _any_null("order_key", "customer_key", "date_key") | (F.col("order_amount") < 0),
                        "invalid_order_fact", "fct_orders", as_of)


def quarantine_fct_order_items(fact: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(
        fact,
        _any_null("order_item_key", "order_key", "product_key") | (F.col("quantity") <= 0)
        | (F.col("unit_price") < 0),
        "invalid_order_item_fact", "fct_order_items", as_of)


def quarantine_fct_payments(fact: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(fact, _any_null("payment_key", "order_id") | (F.col("amount") <= 0),
                        "invalid_payment_fact", "fct_payments", as_of)


def quarantine_fct_shipments(fact: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _tagged_copy(fact, _any_null("shipment_key", "order_id", "date_key"),
                        "invalid_shipment_fact", "fct_shipments", as_of)


WAREHOUSE_QUARANTINE = {
    "quarantine_dim_customers": ("dim_customers", quarantine_dim_customers),
    "quarantine_dim_products": ("dim_products", quarantine_dim_products),
    "quarantine_dim_product_variants": ("dim_product_variants", quarantine_dim_product_variants),
    "quarantine_dim_dates": ("dim_dates", quarantine_dim_dates),
    "quarantine_fct_orders": ("fct_orders", quarantine_fct_orders),
    "quarantine_fct_order_items": ("fct_order_items", quarantine_fct_order_items),
    "quarantine_fct_payments": ("fct_payments", quarantine_fct_payments),
    "quarantine_fct_shipments": ("fct_shipments", quarantine_fct_shipments),
}


# Fact integrity ------------------------------------------------------------------
def _with_presence(df: DataFrame, key: str, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` equals some value of ``keys.key_col``.

    The lookup side is reduced to its distinct keys first (a map-side
    combined aggregate), so the left join can never multiply rows.
    """
    present = keys.select(F.col(key_col).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(present, df[key] == present[f"_{flag}_key"], "left").drop(f"_{flag}_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_fact_integrity(fct_items: DataFrame, fct_orders: DataFrame, dim_customers: DataFrame,
                        dim_products: DataFrame) -> DataFrame:
    """Order-line facts once per broken integrity rule, with a ``quarantine_reason``.

    Each line takes ``customer_key`` from the order fact rows whose order id
    equals its ``order_key`` (several matches repeat the line). Rules:
    ``orphan_customer_sk`` (no known customer), ``orphan_product_sk`` (no
    known product), ``negative_qty_or_amount`` (quantity below 1, or negative
    unit price or amount).
    """
    # Customers are looked up per order, as there are fewer orders than lines.
    orders = _with_presence(fct_orders.select(F.col("order_id").alias("_o_order_id"), "customer_key"),
                            "customer_key", dim_customers, "customer_sk", "_customer_known")
    lines = fct_items.join(orders, fct_items["order_key"] == orders["_o_order_id"], "left").drop("_o_order_id")
    lines = _with_presence(lines, "product_key", dim_products, "product_sk", "_product_known")
    rules = [
        ("orphan_customer_sk", ~F.coalesce("_customer_known", F.lit(False))),
        ("orphan_product_sk", ~F.col("_product_known")),
        ("negative_qty_or_amount",
         (F.col("quantity") < 1) | (F.col("unit_price") < 0) | (F.col("total_price") < 0)),
    ]
    return tag_violations(lines, rules).drop("_customer_known", "_product_known")


def quarantine_fact_integrity(flagged: DataFrame, as_of: dt.datetime = AS_OF,
                              batch_id: str | None = None) -> DataFrame:
    """Flagged lines in the order-items ledger layout, layer ``core``."""
    return _stamp(flagged, "order_items_qt", "core", as_of, batch_id or new_scan_batch_id(), [
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.col("order_key").alias("order_id"),
        F.lit(None).cast("bigint").alias("product_id"),
        F.col("quantity").alias("qty"),
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        F.col("discount").cast(MONEY).alias("discount"),
        F.col("tax").cast(MONEY).alias("tax"),
        F.col("total_price").cast(MONEY).alias("line_amount"),
    ])


PURGE_KEYS = ("order_key", "order_date", "total_price")


def purge_keys(flagged: DataFrame) -> DataFrame:
    """Order id, order time and amount of the lines to purge; a line that lacks one of them matches nothing."""
    return flagged.select(*PURGE_KEYS).dropna().distinct()


def purge_quarantined(fct_items: DataFrame, flagged: DataFrame) -> DataFrame:
    """Fact rows that match no flagged line on order id, order time and amount.

    Equal twins of a flagged line go too; a row with NULL in any of the three
    never matches and always stays. The flagged side is reduced to distinct
    triples before the anti-join, so it cannot multiply work.
    """
    bad = purge_keys(flagged)
    cond = [fct_items[k] == bad[k] for k in PURGE_KEYS]
    return fct_items.join(bad, cond, "left_anti")


# Reference SQL (DuckDB) ------------------------------------------------------------
_AS_OF_SQL = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
_BLANK = "coalesce(trim({c}, ' ') = '', true)"


def _bronze_sql(table: str, columns: str, rules: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT {_AS_OF_SQL} AS snapshot_ts, '{reason}' AS quarantine_reason, 'bronze' AS source_layer, "
        f"NULL AS scan_batch_id, {columns} FROM {table} WHERE {pred}"
        for reason, pred in rules
    ]
    return "\nUNION ALL\n".join(parts)


_OUT = "({c} < TIMESTAMPTZ '1970-01-01 00:00:00+00' OR {c} > TIMESTAMPTZ '2024-04-{d} 00:00:00+00')"

QUARANTINE_BRONZE_CUSTOMERS_SQL = _bronze_sql(
    "customers_raw", "customer_id, email, name AS customer_name, country, created_at, status", [
        ("totally_empty_row", "customer_id IS NULL AND " + " AND ".join(
            _BLANK.format(c=c) for c in ("name", "email", "country"))),
        ("created_at_out_of_range", _OUT.format(c="created_at", d="02")),
    ])

QUARANTINE_BRONZE_ORDERS_SQL = _bronze_sql(
    "orders_raw", "order_id, CAST(customer_id AS BIGINT) AS customer_id, currency, status, order_ts, total_amount", [
        ("order_id_null", "order_id IS NULL"),
        ("customer_id_null", "customer_id IS NULL"),
        ("order_ts_out_of_range", _OUT.format(c="order_ts", d="02")),
        ("total_amount_implausible", "total_amount > 1000000000"),
    ])

QUARANTINE_BRONZE_ORDER_ITEMS_SQL = _bronze_sql(
    "order_items_raw", "order_item_id, order_id, product_id, qty, unit_price, discount, tax, line_amount", [
        ("order_item_id_null", "order_item_id IS NULL"),
        ("qty_implausible", "qty IS NULL OR qty < 0 OR qty > 10000"),
        ("unit_price_implausible", "unit_price < 0 OR unit_price > 100000000"),
        ("line_amount_implausible", "line_amount < 0 OR line_amount > 1000000000"),
    ])

QUARANTINE_BRONZE_PAYMENTS_SQL = _bronze_sql(
    "payments_raw", "payment_id, order_id, method, amount, status, paid_ts", [
        ("payment_id_null", "payment_id IS NULL"),
        ("order_id_null", "order_id IS NULL"),
        ("amount_implausible", "amount < 0 OR amount > 1000000000"),
        ("paid_ts_out_of_range", _OUT.format(c="paid_ts", d="02")),
    ])

QUARANTINE_BRONZE_PRODUCTS_SQL = _bronze_sql(
    "products_raw", "product_id, title, category, brand, active", [
        ("product_id_null", "product_id IS NULL"),
        ("totally_empty_product", "product_id IS NULL AND " + " AND ".join(
            _BLANK.format(c=c) for c in ("title", "category", "brand"))),
    ])

QUARANTINE_BRONZE_PRODUCT_VARIANTS_SQL = _bronze_sql(
    "product_variants_raw", "variant_id, product_id, sku, price, active", [
        ("variant_id_null", "variant_id IS NULL"),
        ("product_id_null", "product_id IS NULL"),
        ("totally_empty_variant", "variant_id IS NULL AND product_id IS NULL AND " + _BLANK.format(c="sku")),
        ("variant_price_implausible", "price < 0 OR price > 1000000000"),
    ])

QUARANTINE_BRONZE_SHIPMENTS_SQL = _bronze_sql(
    "shipments_raw", "shipment_id, order_id, carrier, service, tracking_no, shipped_ts, status", [
        ("shipment_id_null", "shipment_id IS NULL"),
        ("order_id_null", "order_id IS NULL"),
        ("shipped_ts_out_of_range", _OUT.format(c="shipped_ts", d="08")),
    ])

QUARANTINE_STG_SQL = {
    "quarantine_stg_customers": """SELECT * FROM stg_customers WHERE customer_id IS NULL OR email IS NULL
        OR name IS NULL OR country IS NULL OR created_at IS NULL OR status IS NULL OR email NOT LIKE '%@%'""",
    "quarantine_stg_orders": """SELECT * FROM stg_orders WHERE order_id IS NULL OR customer_id IS NULL
        OR channel_id IS NULL OR order_at IS NULL OR currency IS NULL OR total_amount < 0
        OR status NOT IN ('created', 'paid', 'shipped', 'cancelled')""",
    "quarantine_stg_order_items": """SELECT * FROM stg_order_items WHERE order_item_id IS NULL
        OR order_id IS NULL OR product_id IS NULL OR variant_id IS NULL OR created_at IS NULL OR quantity <= 0
        OR unit_price < 0 OR discount < 0 OR tax < 0 OR total_price < 0""",
    "quarantine_stg_payments": """SELECT * FROM stg_payments WHERE payment_id IS NULL OR order_id IS NULL
        OR paid_at IS NULL OR status IS NULL OR amount < 0
        OR status NOT IN ('paid', 'pending', 'failed', 'refunded')
        OR payment_method NOT IN ('CreditCard', 'EWallet', 'PayNow', 'PayLater')""",
    "quarantine_stg_products": """SELECT * FROM stg_products WHERE product_id IS NULL OR title IS NULL
        OR category IS NULL OR brand IS NULL OR active IS NULL""",
    "quarantine_stg_product_variants": """SELECT * FROM stg_product_variants WHERE variant_id IS NULL
        OR product_id IS NULL OR sku IS NULL OR barcode IS NULL OR active IS NULL OR price < 0 OR cost < 0""",
    "quarantine_stg_shipments": """SELECT * FROM stg_shipments WHERE shipment_id IS NULL OR order_id IS NULL
        OR carrier IS NULL OR service IS NULL OR status IS NULL OR tracking_number IS NULL
        OR shipped_at IS NULL""",
}


def _dwh_sql(model: str, condition: str, reason: str, source: str) -> str:
    return (f"SELECT *, '{reason}' AS quarantine_reason, {_AS_OF_SQL} AS quarantine_ts, "
            f"'{source}' AS source_model FROM {model} WHERE {condition}")


QUARANTINE_DWH_SQL = {
    "quarantine_dim_customers": _dwh_sql(
        "dim_customers", "customer_sk IS NULL OR customer_id IS NULL OR email IS NULL OR email NOT LIKE '%@%'",
        "invalid_customer_record", "dim_customers"),
    "quarantine_dim_products": _dwh_sql(
        "dim_products", "product_sk IS NULL OR product_id IS NULL OR title IS NULL",
        "invalid_product_record", "dim_products"),
    "quarantine_dim_product_variants": _dwh_sql(
        "dim_product_variants", "variant_sk IS NULL OR product_sk IS NULL OR price IS NULL",
        "invalid_product_variant_record", "dim_product_variants"),
    "quarantine_fct_orders": _dwh_sql(
        "fct_orders", "order_key IS NULL OR customer_key IS NULL OR date_key IS NULL OR order_amount < 0",
        "invalid_order_fact", "fct_orders"),
    "quarantine_fct_order_items": _dwh_sql(
        "fct_order_items", "order_item_key IS NULL OR order_key IS NULL OR product_key IS NULL "
        "OR quantity <= 0 OR unit_price < 0", "invalid_order_item_fact", "fct_order_items"),
    "quarantine_fct_payments": _dwh_sql(
        "fct_payments", "payment_key IS NULL OR order_id IS NULL OR amount <= 0",
        "invalid_payment_fact", "fct_payments"),
    "quarantine_fct_shipments": _dwh_sql(
        "fct_shipments", "shipment_key IS NULL OR order_id IS NULL OR date_key IS NULL",
        "invalid_shipment_fact", "fct_shipments"),
}

FLAGGED_LINES_SQL = """
SELECT l.*, r.reason AS quarantine_reason
FROM (SELECT i.*, o.customer_key FROM fct_order_items i LEFT JOIN fct_orders o ON i.order_key = o.order_id) l,
     (VALUES ('orphan_customer_sk'), ('orphan_product_sk'), ('negative_qty_or_amount')) r(reason)
WHERE (r.reason = 'orphan_customer_sk'
       AND (l.customer_key IS NULL OR l.customer_key NOT IN (SELECT customer_sk FROM dim_customers)))
   OR (r.reason = 'orphan_product_sk'
       AND (l.product_key IS NULL OR l.product_key NOT IN (SELECT product_sk FROM dim_products)))
   OR (r.reason = 'negative_qty_or_amount' AND (l.quantity < 1 OR l.unit_price < 0 OR l.total_price < 0))"""

QUARANTINE_FACT_INTEGRITY_SQL = f"""
SELECT {_AS_OF_SQL} AS snapshot_ts, quarantine_reason, 'core' AS source_layer, NULL AS scan_batch_id,
       CAST(NULL AS BIGINT) AS order_item_id, order_key AS order_id, CAST(NULL AS BIGINT) AS product_id,
       quantity AS qty, CAST(unit_price AS DECIMAL(12,2)) AS unit_price, CAST(discount AS DECIMAL(12,2)) AS discount,
       CAST(tax AS DECIMAL(12,2)) AS tax, CAST(total_price AS DECIMAL(12,2)) AS line_amount
FROM flagged_lines"""

PURGE_QUARANTINED_LINES_SQL = """
SELECT * FROM fct_order_items f
WHERE NOT EXISTS (SELECT 1 FROM flagged_lines b WHERE b.order_key = f.order_key
                  AND b.order_date = f.order_date AND b.total_price = f.total_price)"""
