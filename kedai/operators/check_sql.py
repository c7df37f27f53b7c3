"""Reference SQL (DuckDB) for check suites, column tests, profiles and KPIs.

Each statement is generated from the same declarations the Spark jobs run
(the suite lists, the declared raw schemas), but evaluates them with plain
SQL aggregates per check, so the tests compare two independent evaluations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from kedai.operators import suites
from kedai.operators.checks import Check, ColumnTest
from kedai.schemas import BRONZE_SCHEMAS, ENVELOPE_COLUMNS, RAW_TABLES

AS_OF_SQL = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _in_list(values: Sequence[str]) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


def _metric_sql(c: Check, table: str, time_columns: Mapping[str, str]) -> str:
    m, col = c.metric, c.column_name
    if m == "row_count":
        return f"(SELECT CAST(count(*) AS DOUBLE) FROM {table})"
    text = f"CAST({col} AS VARCHAR)"
    if m == "missing_count":
        return f"(SELECT CAST(count(*) FILTER (WHERE {col} IS NULL) AS DOUBLE) FROM {table})"
    if m == "missing_percent":
        return f"(SELECT 100.0 * count(*) FILTER (WHERE {col} IS NULL) / nullif(count(*), 0) FROM {table})"
    if m == "duplicate_count":
        return (f"(SELECT CAST(count(*) AS DOUBLE) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
                f"GROUP BY {col} HAVING count(*) > 1))")
    if m == "unique_count":
        return f"(SELECT CAST(count(DISTINCT {col}) AS DOUBLE) FROM {table})"
    if m in ("invalid_count_values", "invalid_percent"):
        bad = f"count(*) FILTER (WHERE {col} IS NOT NULL AND {text} NOT IN {_in_list(c.options)})"
        if m == "invalid_count_values":
            return f"(SELECT CAST({bad} AS DOUBLE) FROM {table})"
        return f"(SELECT 100.0 * {bad} / nullif(count(*), 0) FROM {table})"
    if m == "invalid_count_regex":
        return (f"(SELECT CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND NOT regexp_matches({text}, "
                f"{_quote(c.options[0])})) AS DOUBLE) FROM {table})")
    if m == "invalid_count_length":
        return (f"(SELECT CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND length({text}) < "
                f"{int(float(c.options[0]))}) AS DOUBLE) FROM {table})")
    if m == "invalid_count_range":
        return (f"(SELECT CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND CAST({col} AS DOUBLE) <= "
                f"{float(c.options[0])}) AS DOUBLE) FROM {table})")
    if m in ("min_value", "max_value", "avg_value"):
        fn = {"min_value": "min", "max_value": "max", "avg_value": "avg"}[m]
        return f"(SELECT CAST({fn}(CAST({col} AS DOUBLE)) AS DOUBLE) FROM {table})"
    if m == "avg_length":
        return f"(SELECT CAST(avg(length({text})) AS DOUBLE) FROM {table})"
    if m == "freshness_days":
        kind = time_columns.get(f"{c.table_name}.{col}", "timestamp")
        newest = f"max({col})" if kind != "date" else f"CAST(max({col}) AS TIMESTAMP)"
        if kind == "timestamptz":
            newest = f"timezone('UTC', max({col}))"
        return (f"(SELECT (epoch_us({AS_OF_SQL}) - epoch_us({newest})) / 86400000000.0 FROM {table})")
    raise ValueError(m)


def suite_sql(checks: Sequence[Check], columns: Mapping[str, Sequence[str]], with_id: bool = False,
              time_columns: Mapping[str, str] | None = None) -> str:
    """One SELECT per check, UNION ALL; unknown tables or columns give 'error'."""
    parts = []
    for c in checks:
        known = c.table_name in columns and (c.column_name is None or c.column_name in columns[c.table_name])
        value = _metric_sql(c, c.table_name, time_columns or {}) if known else "CAST(NULL AS DOUBLE)"
        t = float(c.threshold)
        outcome = (f"CASE WHEN v {c.comparator} {t} THEN 'pass' ELSE 'fail' END" if known else "'error'")
        column = "NULL" if c.column_name is None else _quote(c.column_name)
        head = f"CAST({c.check_id} AS BIGINT) AS check_id, " if with_id else ""
        parts.append(
            f"SELECT {head}{_quote(c.layer)} AS layer, {_quote(c.table_name)} AS table_name, "
            f"{_quote(c.name)} AS check_name, {_quote(c.metric)} AS metric, CAST({column} AS VARCHAR) AS column_name, "
            f"v AS value, {_quote(c.comparator)} AS comparator, CAST({t} AS DOUBLE) AS threshold, {outcome} AS outcome "
            f"FROM (SELECT {value} AS v)")
    return "\nUNION ALL\n".join(parts)


def column_tests_sql(tests: Sequence[ColumnTest]) -> str:
    parts = []
    for t in tests:
        col, table = t.column_name, t.table_name
        if t.test == "not_null":
            failures = f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"
        elif t.test == "accepted_values":
            failures = f"(SELECT count(DISTINCT {col}) FROM {table} WHERE {col} NOT IN {_in_list(t.values)})"
        else:
            failures = (f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} "
                        f"HAVING count(*) > 1))")
        parts.append(
            f"SELECT {_quote(table)} AS table_name, {_quote(col)} AS column_name, {_quote(t.test)} AS test, "
            f"f AS failures, CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (SELECT {failures} AS f)")
    return "\nUNION ALL\n".join(parts)


STAGING_COLUMNS = {t: list(c) for t, c in suites.STAGING_COLUMNS.items()}
WAREHOUSE_COLUMNS = {
    "dim_customers": ["customer_sk", "customer_id", "email", "name", "country", "status", "created_at"],
    "dim_products": ["product_sk", "product_id", "title", "category"],
    "dim_product_variants": ["variant_sk", "variant_id", "product_sk", "price"],
    "fct_orders": ["order_key", "order_id", "customer_key", "date_key", "order_date", "status", "currency",
                   "order_amount"],
    "fct_order_items": ["order_item_key", "order_item_id", "order_key", "product_key", "variant_key", "date_key",
                        "quantity", "unit_price", "discount", "tax", "total_price", "order_date"],
    "fct_payments": ["payment_key", "payment_id", "order_id", "customer_key", "date_key", "paid_date", "amount",
                     "payment_method", "status"],
    "fct_shipments": ["shipment_key", "shipment_id", "order_id", "date_key", "ship_date", "carrier", "service",
                      "tracking_number", "status"],
}
MART_COLUMNS = {**suites.MART_COLUMNS, "mart_customer_metrics": [
    "customer_sk", "customer_name", "country", "total_orders", "total_items", "lifetime_value", "avg_order_value",
    "first_order_date", "last_order_date", "days_since_last_order"]}
MART_TIME_KINDS = {"mart_daily_revenue.order_date": "date"}


CHECKS_STAGING_SQL = suite_sql(suites.staging_suite(), STAGING_COLUMNS)
CHECKS_WAREHOUSE_SQL = suite_sql(suites.warehouse_suite(), WAREHOUSE_COLUMNS)
CHECKS_STG_SQL = {
    "checks_stg_customers": suite_sql(suites.stg_customers_suite(), STAGING_COLUMNS),
    "checks_stg_orders": suite_sql(suites.stg_orders_suite(), STAGING_COLUMNS),
    "checks_stg_order_items": suite_sql(suites.stg_order_items_suite(), STAGING_COLUMNS),
    "checks_stg_payments": suite_sql(suites.stg_payments_suite(), STAGING_COLUMNS),
    "checks_stg_products": suite_sql(suites.stg_products_suite(), STAGING_COLUMNS),
    "checks_stg_product_variants": suite_sql(suites.stg_product_variants_suite(), STAGING_COLUMNS),
    "checks_stg_shipments": suite_sql(suites.stg_shipments_suite(), STAGING_COLUMNS),
}
CHECKS_MART_SQL = {
    "checks_mart_orders": suite_sql(suites.mart_orders_suite(), MART_COLUMNS, time_columns=MART_TIME_KINDS),
    "checks_mart_daily_revenue": suite_sql(suites.mart_daily_revenue_suite(), MART_COLUMNS,
                                           time_columns=MART_TIME_KINDS),
    "checks_mart_customer_metrics": suite_sql(suites.mart_customer_metrics_suite(), MART_COLUMNS,
                                              time_columns=MART_TIME_KINDS),
    "checks_mart_product_performance": suite_sql(suites.mart_product_performance_suite(), MART_COLUMNS,
                                                 time_columns=MART_TIME_KINDS),
    "checks_mart_shipments": suite_sql(suites.mart_shipments_suite(), MART_COLUMNS, time_columns=MART_TIME_KINDS),
}
COLUMN_TESTS_STAGING_SQL = column_tests_sql(suites.staging_column_tests())
COLUMN_TESTS_MARTS_SQL = column_tests_sql(suites.mart_column_tests())

KPI_PASS_RATE_SQL = f"""
SELECT coalesce(layer, 'all') AS layer, count(*) AS checks, count(*) FILTER (WHERE outcome = 'pass') AS passed,
       count(*) FILTER (WHERE outcome = 'pass') / count(*) AS pass_rate
FROM ({CHECKS_STAGING_SQL}
      UNION ALL {CHECKS_WAREHOUSE_SQL}
      UNION ALL {suite_sql(suites.marts_suite(), MART_COLUMNS, time_columns=MART_TIME_KINDS)})
GROUP BY ROLLUP (layer)"""

_EVENT_TIMES = [("customers_raw", "created_at"), ("products_raw", "created_at"), ("orders_raw", "order_ts"),
                ("order_items_raw", "created_at"), ("payments_raw", "paid_ts"), ("shipments_raw", "shipped_ts")]

KPI_FRESHNESS_LAG_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, newest, lag_hours, coalesce(lag_hours <= 24, false) AS within_limit FROM (
  SELECT max({c}) AS newest, (epoch_us({AS_OF_SQL}) - epoch_us(max({c}))) / 3600000000.0 AS lag_hours FROM {t})"""
    for t, c in _EVENT_TIMES)

_REQUIRED = [("stg_customers", ["customer_id", "email"]), ("stg_products", ["product_id", "title"]),
             ("stg_product_variants", ["variant_id", "product_id"]), ("stg_orders", ["order_id", "customer_id"]),
             ("stg_order_items", ["order_item_id", "order_id", "product_id"]),
             ("stg_payments", ["payment_id", "order_id"]), ("stg_shipments", ["shipment_id", "order_id"])]

_COMPLETENESS_PARTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) * {len(cols)} AS required_cells, "
    f"{' + '.join(f'count({c})' for c in cols)} AS filled_cells FROM {t}"
    for t, cols in _REQUIRED)

KPI_COMPLETENESS_SQL = f"""
SELECT table_name, CAST(required_cells AS BIGINT) AS required_cells, CAST(filled_cells AS BIGINT) AS filled_cells,
       100.0 * filled_cells / nullif(required_cells, 0) AS completeness_pct
FROM ({_COMPLETENESS_PARTS}
      UNION ALL
      SELECT 'all', sum(required_cells), sum(filled_cells) FROM ({_COMPLETENESS_PARTS}))"""

_KEYS = [("stg_customers", "customer_id"), ("stg_products", "product_id"), ("stg_product_variants", "variant_id"),
         ("stg_orders", "order_id"), ("stg_order_items", "order_item_id"), ("stg_payments", "payment_id"),
         ("stg_shipments", "shipment_id")]

KPI_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count({k}) AS keyed_rows, count(DISTINCT {k}) AS distinct_keys,
       (count({k}) - count(DISTINCT {k})) / nullif(count(*), 0) AS surplus_ratio FROM {t}"""
    for t, k in _KEYS)

KPI_RULE_CONSISTENCY_SQL = """
SELECT count(*) AS orders,
       count(*) FILTER (WHERE abs(paid - revenue) <= 0.01 * revenue) AS consistent,
       count(*) FILTER (WHERE abs(paid - revenue) <= 0.01 * revenue) / nullif(count(*), 0) AS consistency_rate
FROM (SELECT o.order_id, CAST(coalesce(t.order_revenue, 0) AS DOUBLE) AS revenue,
             CAST(coalesce(p.total_paid_amount, 0) AS DOUBLE) AS paid
      FROM (SELECT DISTINCT order_id FROM fct_orders WHERE order_id IS NOT NULL) o
      LEFT JOIN order_item_totals t ON o.order_id = t.order_key
      LEFT JOIN paid_totals p ON o.order_id = p.order_id)"""


def _kind(dtype) -> str:
    name = dtype.typeName()
    if name in ("byte", "short", "integer", "long", "float", "double", "decimal"):
        return "number"
    if name == "string":
        return "text"
    if name in ("timestamp", "timestamp_ntz", "date"):
        return "time"
    return "other"


def _column_metric_sql(table: str, col: str, kind: str) -> str:
    def num(expr: str) -> str:
        return expr if kind == "number" else "CAST(NULL AS DOUBLE)"

    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {col} IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE {col} IS NULL) / nullif(count(*), 0) AS missing_percent,
       count(DISTINCT {col}) AS unique_count,
       (SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}
                              HAVING count(*) > 1)) AS duplicate_count,
       {num(f'CAST(min({col}) AS DOUBLE)')} AS min_value, {num(f'CAST(max({col}) AS DOUBLE)')} AS max_value,
       {num(f'CAST(avg({col}) AS DOUBLE)')} AS avg_value,
       {f'CAST(avg(length({col})) AS DOUBLE)' if kind == 'text' else 'CAST(NULL AS DOUBLE)'} AS avg_length,
       {f'(epoch_us({AS_OF_SQL}) - epoch_us(max({col}))) / 86400000000.0' if kind == 'time'
        else 'CAST(NULL AS DOUBLE)'} AS freshness_days
FROM {table}"""


COLUMN_METRICS_SQL = "\nUNION ALL\n".join(
    _column_metric_sql(t, f.name, _kind(f.dataType))
    for t in RAW_TABLES for f in BRONZE_SCHEMAS[t].fields if f.name not in ENVELOPE_COLUMNS)
