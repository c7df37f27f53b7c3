"""Reference SQL for DuckDB: independent statements of what the models return.

Each constant is a complete query over views named as the raw tables. The
tests run it next to the Spark job and compare the two results as bags of
rows; the SQL is written from the same rules but shares no code with the
DataFrame implementation.
"""

from __future__ import annotations

from kedai.operators import check_sql, dimensions, facts, history, marts, profiling, quarantine, staging

_WAREHOUSE_CTES = [
    *staging.STAGING_SQL.items(),
    ("dim_customers", dimensions.DIM_CUSTOMERS_SQL),
    ("dim_products", dimensions.DIM_PRODUCTS_SQL),
    ("dim_product_variants", dimensions.DIM_PRODUCT_VARIANTS_SQL),
    ("dim_dates", dimensions.DIM_DATES_SQL),
    ("fct_orders", facts.FCT_ORDERS_SQL),
    ("fct_order_items", facts.FCT_ORDER_ITEMS_SQL),
    ("fct_payments", facts.FCT_PAYMENTS_SQL),
    ("fct_shipments", facts.FCT_SHIPMENTS_SQL),
    ("order_item_totals", marts.ORDER_ITEM_TOTALS_SQL),
    ("payments_by_status", marts.PAYMENTS_BY_STATUS_SQL),
    ("paid_totals", marts.PAID_TOTALS_SQL),
    ("mart_orders", marts.MART_ORDERS_SQL),
    ("mart_daily_revenue", marts.MART_DAILY_REVENUE_SQL),
    ("mart_customer_metrics", marts.MART_CUSTOMER_METRICS_SQL),
    ("mart_product_performance", marts.MART_PRODUCT_PERFORMANCE_SQL),
    ("mart_shipments", marts.MART_SHIPMENTS_SQL),
]


def over_warehouse(select_sql: str) -> str:
    """Prefix a query with CTEs defining every staging, warehouse and mart relation."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _WAREHOUSE_CTES)
    return f"WITH {ctes}\n{select_sql}"


def _model(name: str) -> str:
    return over_warehouse(f"SELECT * FROM {name}")


STG_CUSTOMERS = staging.STG_CUSTOMERS_SQL
STG_ORDERS = staging.STG_ORDERS_SQL
STG_ORDER_ITEMS = staging.STG_ORDER_ITEMS_SQL
STG_PRODUCTS = staging.STG_PRODUCTS_SQL
STG_PRODUCT_VARIANTS = staging.STG_PRODUCT_VARIANTS_SQL
STG_PAYMENTS = staging.STG_PAYMENTS_SQL
STG_SHIPMENTS = staging.STG_SHIPMENTS_SQL
DIM_CUSTOMERS = _model("dim_customers")
DIM_PRODUCTS = _model("dim_products")
DIM_PRODUCT_VARIANTS = _model("dim_product_variants")
FCT_ORDERS = _model("fct_orders")
FCT_ORDER_ITEMS = _model("fct_order_items")
FCT_PAYMENTS = _model("fct_payments")
FCT_SHIPMENTS = _model("fct_shipments")
ORDER_ITEM_TOTALS = _model("order_item_totals")
PAYMENTS_BY_STATUS = _model("payments_by_status")
PAID_TOTALS = _model("paid_totals")
MART_ORDERS = _model("mart_orders")
MART_DAILY_REVENUE = _model("mart_daily_revenue")
MART_CUSTOMER_METRICS = _model("mart_customer_metrics")
MART_PRODUCT_PERFORMANCE = _model("mart_product_performance")
MART_SHIPMENTS = _model("mart_shipments")

QUARANTINE_BRONZE_CUSTOMERS = quarantine.QUARANTINE_BRONZE_CUSTOMERS_SQL
QUARANTINE_BRONZE_ORDERS = quarantine.QUARANTINE_BRONZE_ORDERS_SQL
QUARANTINE_BRONZE_ORDER_ITEMS = quarantine.QUARANTINE_BRONZE_ORDER_ITEMS_SQL
QUARANTINE_BRONZE_PAYMENTS = quarantine.QUARANTINE_BRONZE_PAYMENTS_SQL
QUARANTINE_BRONZE_PRODUCTS = quarantine.QUARANTINE_BRONZE_PRODUCTS_SQL
QUARANTINE_BRONZE_PRODUCT_VARIANTS = quarantine.QUARANTINE_BRONZE_PRODUCT_VARIANTS_SQL
QUARANTINE_BRONZE_SHIPMENTS = quarantine.QUARANTINE_BRONZE_SHIPMENTS_SQL
QUARANTINE_BRONZE_LEDGER = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, quarantine_reason, count(*) AS rows FROM ({sql}) GROUP BY quarantine_reason"
    for table, sql in [
        ("customers_raw", QUARANTINE_BRONZE_CUSTOMERS),
        ("products_raw", QUARANTINE_BRONZE_PRODUCTS),
        ("product_variants_raw", QUARANTINE_BRONZE_PRODUCT_VARIANTS),
        ("orders_raw", QUARANTINE_BRONZE_ORDERS),
        ("order_items_raw", QUARANTINE_BRONZE_ORDER_ITEMS),
        ("payments_raw", QUARANTINE_BRONZE_PAYMENTS),
        ("shipments_raw", QUARANTINE_BRONZE_SHIPMENTS),
    ]
)
QUARANTINE_STG_CUSTOMERS = over_warehouse(quarantine.QUARANTINE_STG_SQL["quarantine_stg_customers"])
QUARANTINE_STG_ORDERS = over_warehouse(quarantine.QUARANTINE_STG_SQL["quarantine_stg_orders"])
QUARANTINE_STG_ORDER_ITEMS = over_warehouse(quarantine.QUARANTINE_STG_SQL["quarantine_stg_order_items"])
QUARANTINE_STG_PAYMENTS = over_warehouse(quarantine.QUARANTINE_STG_SQL["quarantine_stg_payments"])
QUARANTINE_STG_PRODUCTS = over_warehouse(quarantine.QUARANTINE_STG_SQL["quarantine_stg_products"])
QUARANTINE_STG_PRODUCT_VARIANTS = over_warehouse(quarantine.QUARANTINE_STG_SQL["quarantine_stg_product_variants"])
QUARANTINE_STG_SHIPMENTS = over_warehouse(quarantine.QUARANTINE_STG_SQL["quarantine_stg_shipments"])
QUARANTINE_DIM_CUSTOMERS = over_warehouse(quarantine.QUARANTINE_DWH_SQL["quarantine_dim_customers"])
QUARANTINE_DIM_PRODUCTS = over_warehouse(quarantine.QUARANTINE_DWH_SQL["quarantine_dim_products"])
QUARANTINE_DIM_PRODUCT_VARIANTS = over_warehouse(quarantine.QUARANTINE_DWH_SQL["quarantine_dim_product_variants"])
QUARANTINE_FCT_ORDERS = over_warehouse(quarantine.QUARANTINE_DWH_SQL["quarantine_fct_orders"])
QUARANTINE_FCT_ORDER_ITEMS = over_warehouse(quarantine.QUARANTINE_DWH_SQL["quarantine_fct_order_items"])
QUARANTINE_FCT_PAYMENTS = over_warehouse(quarantine.QUARANTINE_DWH_SQL["quarantine_fct_payments"])
QUARANTINE_FCT_SHIPMENTS = over_warehouse(quarantine.QUARANTINE_DWH_SQL["quarantine_fct_shipments"])
QUARANTINE_FACT_INTEGRITY = over_warehouse(
    f", flagged_lines AS ({quarantine.FLAGGED_LINES_SQL})\n{quarantine.QUARANTINE_FACT_INTEGRITY_SQL}")
PURGE_QUARANTINED_LINES = over_warehouse(
    f", flagged_lines AS ({quarantine.FLAGGED_LINES_SQL})\n{quarantine.PURGE_QUARANTINED_LINES_SQL}")

DUPLICATE_KEYS = profiling.DUPLICATE_KEYS_SQL
INVALID_VALUES = profiling.INVALID_VALUES_SQL
ORPHAN_KEYS = profiling.ORPHAN_KEYS_SQL

CHECKS_STAGING = over_warehouse(check_sql.CHECKS_STAGING_SQL)
CHECKS_WAREHOUSE = over_warehouse(check_sql.CHECKS_WAREHOUSE_SQL)
CHECKS_STG_CUSTOMERS = over_warehouse(check_sql.CHECKS_STG_SQL["checks_stg_customers"])
CHECKS_STG_ORDERS = over_warehouse(check_sql.CHECKS_STG_SQL["checks_stg_orders"])
CHECKS_STG_ORDER_ITEMS = over_warehouse(check_sql.CHECKS_STG_SQL["checks_stg_order_items"])
CHECKS_STG_PAYMENTS = over_warehouse(check_sql.CHECKS_STG_SQL["checks_stg_payments"])
CHECKS_STG_PRODUCTS = over_warehouse(check_sql.CHECKS_STG_SQL["checks_stg_products"])
CHECKS_STG_PRODUCT_VARIANTS = over_warehouse(check_sql.CHECKS_STG_SQL["checks_stg_product_variants"])
CHECKS_STG_SHIPMENTS = over_warehouse(check_sql.CHECKS_STG_SQL["checks_stg_shipments"])
CHECKS_MART_ORDERS = over_warehouse(check_sql.CHECKS_MART_SQL["checks_mart_orders"])
CHECKS_MART_DAILY_REVENUE = over_warehouse(check_sql.CHECKS_MART_SQL["checks_mart_daily_revenue"])
CHECKS_MART_CUSTOMER_METRICS = over_warehouse(check_sql.CHECKS_MART_SQL["checks_mart_customer_metrics"])
CHECKS_MART_PRODUCT_PERFORMANCE = over_warehouse(check_sql.CHECKS_MART_SQL["checks_mart_product_performance"])
CHECKS_MART_SHIPMENTS = over_warehouse(check_sql.CHECKS_MART_SQL["checks_mart_shipments"])
COLUMN_TESTS_STAGING = over_warehouse(check_sql.COLUMN_TESTS_STAGING_SQL)
COLUMN_TESTS_MARTS = over_warehouse(check_sql.COLUMN_TESTS_MARTS_SQL)
KPI_PASS_RATE = over_warehouse(check_sql.KPI_PASS_RATE_SQL)
KPI_FRESHNESS_LAG = check_sql.KPI_FRESHNESS_LAG_SQL
KPI_COMPLETENESS = over_warehouse(check_sql.KPI_COMPLETENESS_SQL)
KPI_UNIQUENESS = over_warehouse(check_sql.KPI_UNIQUENESS_SQL)
KPI_RULE_CONSISTENCY = over_warehouse(check_sql.KPI_RULE_CONSISTENCY_SQL)
COLUMN_METRICS = check_sql.COLUMN_METRICS_SQL

SNAPSHOT_CUSTOMERS_SCD2 = history.SNAPSHOT_CUSTOMERS_SCD2_SQL
SNAPSHOT_PRODUCTS_SCD2 = history.SNAPSHOT_PRODUCTS_SCD2_SQL
REPLAY_CUSTOMER_HISTORY = history.REPLAY_CUSTOMER_HISTORY_SQL

# Landing and connectors: rows per raw table, rows per mart.
RAW_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded FROM {t}"
    for t in ["customers_raw", "products_raw", "product_variants_raw", "orders_raw", "order_items_raw",
              "payments_raw", "shipments_raw"])
LOAD_BRONZE_BATCH = RAW_ROW_COUNTS
SEED_BRONZE_SYNTHETIC = RAW_ROW_COUNTS
EXPORT_MARTS_JDBC = over_warehouse("\nUNION ALL\n".join(
    f"SELECT '{m}' AS table_name, count(*) AS rows_written, count(*) AS rows_read FROM {m}"
    for m in ["mart_orders", "mart_daily_revenue", "mart_customer_metrics", "mart_product_performance",
              "mart_shipments"]))

# Gated refreshes: the verdict follows from the suites; quarantine rows from the copies.
_STAGING_COPIES = " + ".join(
    f"(SELECT count(*) FROM ({quarantine.QUARANTINE_STG_SQL[n]}))" for n in quarantine.QUARANTINE_STG_SQL)
_WAREHOUSE_COPIES = " + ".join(
    f"(SELECT count(*) FROM ({quarantine.QUARANTINE_DWH_SQL[n]}))" for n in quarantine.QUARANTINE_DWH_SQL)
_MART_RESULTS = check_sql.suite_sql(check_sql.suites.marts_suite(), check_sql.MART_COLUMNS,
                                    time_columns=check_sql.MART_TIME_KINDS)


def _gate_sql(layer: str, results: str, copies: str) -> str:
    return (f"SELECT '{layer}' AS layer, CAST(count(*) AS INTEGER) AS checks, "
            f"CAST(count(*) FILTER (WHERE outcome <> 'pass') AS INTEGER) AS failed, "
            f"count(*) FILTER (WHERE outcome <> 'pass') = 0 AS passed, "
            f"CAST(CASE WHEN count(*) FILTER (WHERE outcome <> 'pass') = 0 THEN 0 ELSE {copies} END AS BIGINT) "
            f"AS quarantined_rows FROM ({results})")


STAGING_REFRESH_WITH_GATE = over_warehouse(_gate_sql("staging", check_sql.CHECKS_STAGING_SQL, _STAGING_COPIES))
WAREHOUSE_REFRESH_WITH_GATE = over_warehouse(
    _gate_sql("warehouse", check_sql.CHECKS_WAREHOUSE_SQL, _WAREHOUSE_COPIES))
MARTS_REFRESH_WITH_GATE = over_warehouse(_gate_sql(
    "marts", f"SELECT outcome FROM ({_MART_RESULTS}) UNION ALL SELECT outcome FROM ({check_sql.COLUMN_TESTS_MARTS_SQL})",
    "0"))

_LAYER_ROWS = {
    "staging": " + ".join(f"(SELECT count(*) FROM {t})" for t in staging.STAGING_SQL),
    "warehouse": " + ".join(f"(SELECT count(*) FROM {t})" for t in [
        "dim_customers", "dim_products", "dim_product_variants", "dim_dates", "fct_orders", "fct_order_items",
        "fct_payments", "fct_shipments"]),
    "marts": " + ".join(f"(SELECT count(*) FROM {t})" for t in [
        "mart_orders", "mart_daily_revenue", "mart_customer_metrics", "mart_product_performance",
        "mart_shipments"]),
}
_PASSED = {
    "staging": f"(SELECT count(*) FILTER (WHERE outcome <> 'pass') = 0 FROM ({check_sql.CHECKS_STAGING_SQL}))",
    "warehouse": f"(SELECT count(*) FILTER (WHERE outcome <> 'pass') = 0 FROM ({check_sql.CHECKS_WAREHOUSE_SQL}))",
    "marts": (f"(SELECT count(*) FILTER (WHERE outcome <> 'pass') = 0 FROM (SELECT outcome FROM ({_MART_RESULTS}) "
              f"UNION ALL SELECT outcome FROM ({check_sql.COLUMN_TESTS_MARTS_SQL})))"),
}
LAYERED_REFRESH = over_warehouse(f"""
SELECT layer, built, CAST(CASE WHEN built THEN rows ELSE 0 END AS BIGINT) AS rows_written,
       CASE WHEN built THEN passed END AS passed
FROM (
  SELECT 'staging' AS layer, true AS built, {_LAYER_ROWS['staging']} AS rows, {_PASSED['staging']} AS passed
  UNION ALL
  SELECT 'warehouse', {_PASSED['staging']}, {_LAYER_ROWS['warehouse']}, {_PASSED['warehouse']}
  UNION ALL
  SELECT 'marts', {_PASSED['staging']} AND {_PASSED['warehouse']}, {_LAYER_ROWS['marts']}, {_PASSED['marts']})""")

# Schema compliance: stored column names and types of each raw view against the declaration.
_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "integer": "INTEGER", "string": "VARCHAR",
               "boolean": "BOOLEAN", "timestamp": "TIMESTAMP WITH TIME ZONE", "decimal(12,2)": "DECIMAL(12,2)"}


def _declared(table: str) -> str:
    from kedai.schemas import BRONZE_SCHEMAS

    fields = BRONZE_SCHEMAS[table].fields
    names = ", ".join(f"'{f.name}'" for f in fields)
    types = ", ".join(f"'{_DUCK_TYPES[f.dataType.simpleString()]}'" for f in fields)
    return (f"SELECT '{table}' AS table_name, list(column_name ORDER BY ordinal_position) = [{names}] AS names_match, "
            f"list(data_type ORDER BY ordinal_position) = [{types}] AS type_list "
            f"FROM information_schema.columns WHERE table_name = '{table}'")


_COMPLIANCE_ROWS = "\nUNION ALL\n".join(_declared(t) for t in [
    "customers_raw", "products_raw", "product_variants_raw", "orders_raw", "order_items_raw", "payments_raw",
    "shipments_raw"])
KPI_SCHEMA_COMPLIANCE = f"""
SELECT table_name, names_match, types_match, compliant,
       (SELECT count(*) FILTER (WHERE names_match AND type_list) / 7.0 FROM ({_COMPLIANCE_ROWS})) AS compliance_share
FROM (SELECT table_name, names_match, names_match AND type_list AS types_match, names_match AND type_list AS compliant
      FROM ({_COMPLIANCE_ROWS})
      UNION ALL
      SELECT 'all', NULL, NULL, bool_and(names_match AND type_list) FROM ({_COMPLIANCE_ROWS}))"""
REPLAY_PRODUCT_HISTORY = history.REPLAY_PRODUCT_HISTORY_SQL
ORPHAN_SHARE_BY_DAY = profiling.ORPHAN_SHARE_BY_DAY_SQL
