"""The check suites and column tests scheduled for each layer.

Each suite is plain data (a list of ``Check``) evaluated by ``run_checks``.
Freshness limits are 1,000 days for staging and warehouse and 7 days for the
marts. Status lists differ between suites on purpose (the scheduled staging
suite accepts ``pending`` orders and ``refunded`` payments; the per-table
payment suite accepts ``paylater`` instead of ``refunded``); each list is the
default of its own rule.
"""

from __future__ import annotations

from kedai.operators.checks import Check, ColumnTest

COUNTRIES = ("SG", "MY", "ID", "TH")
ORDER_STATUSES = ("paid", "pending", "cancelled")
CURRENCIES = ("SGD", "MYR", "IDR", "THB")
PAYMENT_METHODS = ("CreditCard", "EWallet", "PayNow", "PayLater")
PAYMENT_STATUSES = ("paid", "pending", "failed", "refunded")
SERVICES = ("Standard", "Express")
SHIPMENT_STATUSES = ("processing", "shipped")
CATEGORIES = ("Electronics", "Accessories", "Audio", "Storage")
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"


def _suite(layer: str, table: str, *specs) -> list[Check]:
    """Checks from (metric, column, comparator, threshold[, options]) tuples."""
    out = []
    for spec in specs:
        metric, column, comparator, threshold, *rest = spec
        out.append(Check(table, metric, column, comparator, float(threshold),
                         tuple(rest[0]) if rest else (), layer))
    return out


def _staging_keyed(key: str) -> list[tuple]:
    """Rows present, id present, fewer than 5,000 repeated id values."""
    return [("row_count", None, ">", 0), ("missing_count", key, "=", 0), ("duplicate_count", key, "<", 5000)]


def _warehouse_keyed(key: str) -> list[tuple]:
    """Rows present, surrogate key present and never repeated."""
    return [("row_count", None, ">", 0), ("missing_count", key, "=", 0), ("duplicate_count", key, "=", 0)]


def staging_suite() -> list[Check]:
    """The scheduled staging suite over the seven staging tables (51 checks)."""
    s = "staging"
    return (
        _suite(s, "stg_customers", *_staging_keyed("customer_id"),
               ("missing_count", "email", "=", 0),
               ("freshness_days", "created_at", "<", 1000),
               ("invalid_percent", "country", "=", 0, COUNTRIES))
        + _suite(s, "stg_products", *_staging_keyed("product_id"),
                 ("missing_count", "title", "=", 0), ("missing_count", "category", "=", 0),
                 ("freshness_days", "created_at", "<", 1000))
        + _suite(s, "stg_product_variants", *_staging_keyed("variant_id"),
                 ("missing_count", "product_id", "=", 0),
                 ("min_value", "price", ">=", 0), ("min_value", "cost", ">=", 0))
        + _suite(s, "stg_orders", *_staging_keyed("order_id"),
                 ("freshness_days", "order_at", "<", 1000), ("min_value", "total_amount", ">=", 0),
                 ("missing_percent", "customer_id", "=", 0),
                 ("invalid_percent", "status", "=", 0, ORDER_STATUSES),
                 ("invalid_percent", "currency", "<", 1, CURRENCIES))
        + _suite(s, "stg_order_items", *_staging_keyed("order_item_id"),
                 ("missing_count", "order_id", "=", 0),
                 ("min_value", "quantity", ">", 0), ("min_value", "unit_price", ">", 0),
                 ("min_value", "total_price", ">=", 0), ("missing_percent", "product_id", "<", 5))
        + _suite(s, "stg_payments", *_staging_keyed("payment_id"),
                 ("missing_count", "order_id", "=", 0), ("freshness_days", "paid_at", "<", 1000),
                 ("min_value", "amount", ">=", 0), ("missing_percent", "payment_method", "<", 5),
                 ("invalid_percent", "payment_method", "<", 1, PAYMENT_METHODS),
                 ("invalid_percent", "status", "=", 0, PAYMENT_STATUSES))
        + _suite(s, "stg_shipments", *_staging_keyed("shipment_id"),
                 ("missing_count", "order_id", "=", 0), ("freshness_days", "shipped_at", "<", 1000),
                 ("missing_percent", "shipped_at", "<", 10),
                 ("invalid_percent", "service", "=", 0, SERVICES),
                 ("invalid_percent", "status", "=", 0, SHIPMENT_STATUSES))
    )


def warehouse_suite() -> list[Check]:
    """The warehouse suite over dimensions and facts (45 checks; the calendar is not checked)."""
    w = "warehouse"
    return (
        _suite(w, "dim_customers", *_warehouse_keyed("customer_sk"), ("missing_count", "customer_id", "=", 0))
        + _suite(w, "dim_products", *_warehouse_keyed("product_sk"),
                 ("missing_count", "product_id", "=", 0), ("missing_count", "title", "=", 0),
                 ("missing_count", "category", "=", 0))
        + _suite(w, "dim_product_variants", *_warehouse_keyed("variant_sk"),
                 ("missing_count", "product_sk", "=", 0), ("missing_count", "variant_id", "=", 0))
        + _suite(w, "fct_orders", *_warehouse_keyed("order_key"),
                 ("missing_count", "customer_key", "=", 0), ("missing_count", "date_key", "=", 0),
                 ("missing_count", "order_amount", "=", 0), ("min_value", "order_amount", ">=", 0),
                 ("freshness_days", "order_date", "<", 1000))
        + _suite(w, "fct_order_items", *_warehouse_keyed("order_item_key"),
                 ("missing_count", "order_key", "=", 0), ("missing_count", "product_key", "=", 0),
                 ("missing_count", "variant_key", "=", 0), ("min_value", "quantity", ">=", 1),
                 ("min_value", "unit_price", ">=", 0), ("freshness_days", "order_date", "<", 1000))
        + _suite(w, "fct_payments", *_warehouse_keyed("payment_key"),
                 ("missing_count", "order_id", "=", 0), ("missing_count", "amount", "=", 0),
                 ("min_value", "amount", ">=", 0), ("freshness_days", "paid_date", "<", 1000))
        + _suite(w, "fct_shipments", *_warehouse_keyed("shipment_key"),
                 ("missing_count", "order_id", "=", 0), ("missing_count", "status", "=", 0),
                 ("freshness_days", "ship_date", "<", 1000))
    )


# Per-table staging suites ------------------------------------------------------
def stg_customers_suite() -> list[Check]:
    return _suite("staging", "stg_customers",
                  ("row_count", None, ">", 0), ("missing_count", "customer_id", "=", 0),
                  ("missing_count", "email", "=", 0), ("missing_count", "name", "=", 0),
                  ("invalid_count_regex", "email", "=", 0, (EMAIL_PATTERN,)),
                  ("invalid_percent", "country", "=", 0, COUNTRIES),
                  ("invalid_count_length", "name", "=", 0, ("2",)), ("avg_length", "name", ">", 2),
                  ("min_value", "customer_id", ">", 0), ("freshness_days", "created_at", "<", 1000))


def stg_orders_suite() -> list[Check]:
    return _suite("staging", "stg_orders",
                  ("row_count", None, ">", 0), ("missing_count", "order_id", "=", 0),
                  ("missing_count", "customer_id", "=", 0), ("missing_count", "order_at", "=", 0),
                  ("invalid_count_values", "status", "=", 0, ORDER_STATUSES),
                  ("invalid_count_values", "currency", "=", 0, CURRENCIES),
                  ("min_value", "total_amount", ">=", 0), ("max_value", "total_amount", "<", 100_000_000),
                  ("avg_value", "total_amount", ">", 0), ("freshness_days", "order_at", "<", 1000))


def stg_order_items_suite() -> list[Check]:
    return _suite("staging", "stg_order_items",
                  ("row_count", None, ">", 0), ("missing_count", "order_item_id", "=", 0),
                  ("missing_count", "order_id", "=", 0), ("missing_count", "product_id", "=", 0),
                  ("missing_count", "quantity", "=", 0), ("missing_count", "unit_price", "=", 0),
                  ("missing_count", "total_price", "=", 0), ("min_value", "quantity", ">=", 0),
                  ("max_value", "quantity", "<", 1000), ("min_value", "unit_price", ">=", 0),
                  ("max_value", "unit_price", "<", 1_000_000), ("min_value", "total_price", ">=", 0))


def stg_payments_suite() -> list[Check]:
    return _suite("staging", "stg_payments",
                  ("row_count", None, ">", 0), ("missing_count", "payment_id", "=", 0),
                  ("missing_count", "order_id", "=", 0), ("missing_count", "amount", "=", 0),
                  ("missing_count", "paid_at", "=", 0), ("duplicate_count", "payment_id", "=", 0),
                  ("min_value", "amount", ">=", 0), ("max_value", "amount", "<", 100_000_000),
                  ("invalid_count_values", "status", "=", 0, ("paid", "pending", "failed", "paylater")),
                  ("freshness_days", "paid_at", "<", 1000))


def stg_products_suite() -> list[Check]:
    return _suite("staging", "stg_products",
                  ("row_count", None, ">", 0), ("missing_count", "title", "=", 0),
                  ("missing_count", "category", "=", 0), ("missing_count", "brand", "=", 0),
                  ("invalid_count_length", "title", "=", 0, ("1",)),
                  ("invalid_count_values", "category", "=", 0, CATEGORIES),
                  ("min_value", "product_id", ">", 0))


def stg_product_variants_suite() -> list[Check]:
    return _suite("staging", "stg_product_variants",
                  ("row_count", None, ">", 0), ("missing_count", "variant_id", "=", 0),
                  ("missing_count", "product_id", "=", 0), ("missing_count", "sku", "=", 0),
                  ("missing_count", "barcode", "=", 0), ("missing_count", "price", "=", 0),
                  ("missing_count", "cost", "=", 0), ("invalid_count_range", "product_id", "=", 0, ("0",)),
                  ("min_value", "price", ">=", 0), ("max_value", "price", "<", 1_000_000),
                  ("min_value", "cost", ">=", 0), ("max_value", "cost", "<", 1_000_000))


def stg_shipments_suite() -> list[Check]:
    return _suite("staging", "stg_shipments",
                  ("row_count", None, ">", 0), ("missing_count", "shipment_id", "=", 0),
                  ("missing_count", "order_id", "=", 0), ("missing_count", "tracking_number", "=", 0),
                  ("missing_count", "shipped_at", "=", 0),
                  ("invalid_count_values", "status", "=", 0, ("processing", "shipped", "delivered")),
                  ("freshness_days", "shipped_at", "<", 1000))


# Mart suites -------------------------------------------------------------------
def mart_orders_suite(paid_minimum: float = 1) -> list[Check]:
    return _suite("marts", "mart_orders",
                  ("row_count", None, ">", 0), ("missing_count", "order_id", "=", 0),
                  ("missing_count", "order_date", "=", 0), ("missing_count", "order_status", "=", 0),
                  ("min_value", "order_revenue", ">=", 0), ("min_value", "total_paid_amount", ">=", paid_minimum),
                  ("freshness_days", "order_date", "<", 7))


def mart_daily_revenue_suite() -> list[Check]:
    return _suite("marts", "mart_daily_revenue",
                  ("row_count", None, ">", 0), ("missing_count", "order_date", "=", 0),
                  ("missing_count", "daily_revenue", "=", 0), ("min_value", "daily_revenue", ">=", 0),
                  ("freshness_days", "order_date", "<", 7))


def mart_customer_metrics_suite() -> list[Check]:
    return _suite("marts", "mart_customer_metrics",
                  ("row_count", None, ">", 0), ("missing_count", "customer_sk", "=", 0),
                  ("min_value", "total_orders", ">=", 0), ("min_value", "lifetime_value", ">=", 0),
                  ("min_value", "avg_order_value", ">=", 0), ("freshness_days", "last_order_date", "<", 7))


def mart_product_performance_suite() -> list[Check]:
    return _suite("marts", "mart_product_performance",
                  ("row_count", None, ">", 0), ("missing_count", "product_key", "=", 0),
                  ("min_value", "total_unit_sold", ">=", 0), ("min_value", "total_revenue", ">=", 0),
                  ("freshness_days", "order_date", "<", 7))


def mart_shipments_suite() -> list[Check]:
    return _suite("marts", "mart_shipments",
                  ("row_count", None, ">", 0), ("missing_count", "shipment_id", "=", 0),
                  ("missing_count", "delivered_date", "=", 0), ("min_value", "shipping_days", ">=", 0),
                  ("max_value", "shipping_days", "<=", 30), ("freshness_days", "delivered_date", "<", 7))


def marts_suite(paid_minimum: float = 1) -> list[Check]:
    return (mart_orders_suite(paid_minimum) + mart_daily_revenue_suite() + mart_customer_metrics_suite()
            + mart_product_performance_suite() + mart_shipments_suite())


# Column tests --------------------------------------------------------------------
STAGING_COLUMNS = {
    "stg_customers": ["customer_id", "email", "name", "country", "created_at", "status", "load_ts"],
    "stg_orders": ["order_id", "customer_id", "channel_id", "order_at", "status", "currency",
                   "total_amount", "load_ts"],
    "stg_order_items": ["order_item_id", "order_id", "product_id", "variant_id", "quantity", "unit_price",
                        "discount", "tax", "total_price", "created_at", "load_ts"],
    "stg_products": ["product_id", "title", "category", "brand", "active", "created_at", "load_ts"],
    "stg_product_variants": ["variant_id", "product_id", "sku", "barcode", "price", "cost", "active",
                             "load_ts"],
    "stg_payments": ["payment_id", "order_id", "payment_method", "amount", "paid_at", "status", "load_ts"],
    "stg_shipments": ["shipment_id", "order_id", "carrier", "service", "tracking_number", "status",
                      "shipped_at", "load_ts"],
}


def staging_column_tests() -> list[ColumnTest]:
    """Non-NULL on every staging column (54), accepted countries (1); shipment status untested."""
    tests = []
    for table, columns in STAGING_COLUMNS.items():
        for col in columns:
            if (table, col) == ("stg_customers", "country"):
                tests.append(ColumnTest(table, col, "accepted_values", COUNTRIES))
            elif (table, col) == ("stg_shipments", "status"):
                continue
            else:
                tests.append(ColumnTest(table, col, "not_null"))
    return tests


MART_COLUMNS = {
    "mart_orders": ["order_key", "order_id", "order_date", "order_status", "customer_name", "country",
                    "unique_item_count", "order_revenue", "avg_item_price", "total_paid_amount",
                    "payment_status", "payment_flag"],
    "mart_daily_revenue": ["order_date", "daily_revenue", "total_payments_received", "total_orders",
                           "unique_customers", "total_items_sold", "avg_order_value", "revenue_per_customer"],
    "mart_customer_metrics": ["customer_sk", "customer_name", "country", "total_orders", "total_items"],
    "mart_product_performance": ["product_key", "order_date", "product_name", "category", "price",
                                 "total_orders", "total_unit_sold", "total_revenue", "avg_selling_price",
                                 "revenue_per_unit"],
    "mart_shipments": ["shipment_key", "shipment_id", "order_id", "customer_name", "country", "carrier",
                       "shipment_status", "delivered_date", "shipping_days", "delivery_status"],
}


def mart_column_tests() -> list[ColumnTest]:
    """Non-NULL on the mart columns (45) and one row per day in daily revenue (1)."""
    tests = [ColumnTest(t, c, "not_null") for t, cols in MART_COLUMNS.items() for c in cols]
    tests.append(ColumnTest("mart_daily_revenue", "order_date", "unique"))
    return tests


WAREHOUSE_KEYS = (
    ("dim_customers", "customer_sk"), ("dim_products", "product_sk"), ("dim_product_variants", "variant_sk"),
    ("fct_orders", "order_key"), ("fct_order_items", "order_item_key"), ("fct_payments", "payment_key"),
    ("fct_shipments", "shipment_key"),
)
# Table and column with the parent table and key that its values should point at. Dimensions of variants
# hash the product id alone, so their product key never matches.
WAREHOUSE_RELATIONSHIPS = (
    ("fct_orders", "customer_key", "dim_customers", "customer_sk"),
    ("fct_orders", "date_key", "dim_dates", "date_sk"),
    ("fct_order_items", "order_key", "fct_orders", "order_id"),
    ("fct_order_items", "product_key", "dim_products", "product_sk"),
    ("fct_order_items", "variant_key", "dim_product_variants", "variant_sk"),
    ("fct_payments", "order_id", "fct_orders", "order_id"),
    ("fct_payments", "customer_key", "dim_customers", "customer_sk"),
    ("fct_shipments", "order_id", "fct_orders", "order_id"),
    ("dim_product_variants", "product_sk", "dim_products", "product_sk"),
)


def warehouse_column_tests() -> list[ColumnTest]:
    """Non-NULL wherever the warehouse suite allows no missing value and on the product history; unique keys."""
    required = [(c.table_name, c.column_name) for c in warehouse_suite() if c.metric == "missing_count"]
    return [ColumnTest(t, c, "not_null") for t, c in [*required, ("products_snapshot", "product_id")]] \
        + [ColumnTest(t, c, "unique") for t, c in WAREHOUSE_KEYS]
