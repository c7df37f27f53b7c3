"""Reference SQL for DuckDB of the reports and late-arrival jobs, over views named as the raw tables."""

from __future__ import annotations

from kedai.operators import history, quarantine
from kedai.operators.reference_sql import over_warehouse

REFUND_EXPOSURE = over_warehouse("""
SELECT *, (refunded_amount + failed_amount) / nullif(CAST(paid_amount AS DOUBLE), 0) AS exposure_ratio
FROM (SELECT CAST(paid_at AS DATE) AS paid_on, payment_method,
             coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS paid_amount,
             coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0) AS refunded_amount,
             coalesce(sum(amount) FILTER (WHERE status = 'failed'), 0) AS failed_amount
      FROM stg_payments WHERE status IN ('paid', 'refunded', 'failed') GROUP BY ALL)""")

UNSHIPPED_ORDERS = over_warehouse("""
SELECT order_id, customer_id, min(order_at) AS ordered_at,
       CAST(floor(epoch(TIMESTAMP '2024-04-01' - min(order_at)) / 86400) AS INTEGER) AS days_waiting,
       order_id IN (SELECT order_id FROM stg_shipments WHERE order_id IS NOT NULL) AS parcel_booked
FROM stg_orders
WHERE status = 'paid' AND order_id IS NOT NULL AND order_at IS NOT NULL AND order_id NOT IN (
  SELECT order_id FROM stg_shipments WHERE order_id IS NOT NULL AND shipped_at <= TIMESTAMP '2024-04-01')
GROUP BY order_id, customer_id HAVING min(order_at) <= TIMESTAMP '2024-03-26'""")

RELATIONSHIP_FAILURES = over_warehouse("\nUNION ALL\n".join(f"""
SELECT '{child}.{column}' AS child, '{parent}.{column}' AS parent, {column} AS key_value, count(*) AS child_rows
FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)
GROUP BY {column}""" for child, column, parent in [
    ("stg_orders", "customer_id", "stg_customers"), ("stg_order_items", "order_id", "stg_orders"),
    ("stg_payments", "order_id", "stg_orders"), ("stg_shipments", "order_id", "stg_orders"),
    ("stg_order_items", "product_id", "stg_products"), ("stg_product_variants", "product_id", "stg_products"),
    ("stg_order_items", "variant_id", "stg_product_variants"), ("mart_shipments", "order_id", "mart_orders")]))

_REQUIRED = {
    "dim_customers": ["customer_sk", "customer_id"],
    "dim_products": ["product_sk", "product_id", "title", "category"],
    "dim_product_variants": ["variant_sk", "product_sk", "variant_id"],
    "fct_orders": ["order_key", "customer_key", "date_key", "order_amount"],
    "fct_order_items": ["order_item_key", "order_key", "product_key", "variant_key"],
    "fct_payments": ["payment_key", "order_id", "amount"],
    "fct_shipments": ["shipment_key", "order_id", "status"],
}
_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) * {len(columns)} AS required_cells, "
    f"{' + '.join(f'count({c})' for c in columns)} AS filled_cells FROM {table}" for table, columns in _REQUIRED.items())
KPI_COMPLETENESS_WAREHOUSE = over_warehouse(f"""
SELECT *, 100.0 * filled_cells / nullif(required_cells, 0) AS completeness_pct
FROM ({_CELLS} UNION ALL SELECT 'all', sum(required_cells), sum(filled_cells) FROM ({_CELLS}))""")

KPI_FRESHNESS_STAGING_MARTS = over_warehouse("\nUNION ALL\n".join(f"""
SELECT '{layer}' AS layer, '{table}' AS table_name, timezone('UTC', newest) AS newest,
       epoch_us(TIMESTAMP '2024-04-01' - newest) / 3.6e9 AS lag_hours,
       coalesce(newest >= TIMESTAMP '2024-03-31', false) AS within_limit, future_rows
FROM (SELECT max(t) FILTER (WHERE t <= TIMESTAMP '2024-04-01') AS newest,
             count(*) FILTER (WHERE t > TIMESTAMP '2024-04-01') AS future_rows
      FROM (SELECT CAST({column} AS TIMESTAMP) AS t FROM {table}))""" for layer, table, column in [
    ("staging", "stg_customers", "created_at"), ("staging", "stg_products", "created_at"),
    ("staging", "stg_order_items", "created_at"), ("staging", "stg_orders", "order_at"),
    ("staging", "stg_payments", "paid_at"), ("staging", "stg_shipments", "shipped_at"),
    ("marts", "mart_orders", "order_date"), ("marts", "mart_daily_revenue", "order_date"),
    ("marts", "mart_product_performance", "order_date"), ("marts", "mart_customer_metrics", "last_order_date"),
    ("marts", "mart_shipments", "delivered_date")]))

# Orders, lines and payments with rows that were landed twice counted once.
_ONCE = """
  once_orders AS (SELECT order_id, customer_id, timezone('UTC', order_ts) AS order_at, round(total_amount) AS amount
                  FROM (SELECT DISTINCT * FROM orders_raw)),
  once_lines AS (SELECT order_id, product_id, qty, qty * round(unit_price) AS revenue
                 FROM (SELECT DISTINCT * FROM order_items_raw)),
  once_paid AS (SELECT order_id, round(amount) AS amount FROM (SELECT DISTINCT * FROM payments_raw)
                WHERE trim(status, ' ') = 'paid')"""

REVENUE_RECONCILIATION = over_warehouse(f""", {_ONCE},
  dated AS (SELECT order_id, CAST(min(order_at) AS DATE) AS order_date FROM once_orders
            WHERE order_id IS NOT NULL GROUP BY order_id),
  told AS (SELECT order_date, 1 AS n, 0 AS header, 0 AS line, 0 AS paid, 0 AS mart FROM dated
           UNION ALL SELECT order_date, 0, amount, 0, 0, 0 FROM dated JOIN once_orders USING (order_id)
           UNION ALL SELECT order_date, 0, 0, revenue, 0, 0 FROM dated JOIN once_lines USING (order_id)
           UNION ALL SELECT order_date, 0, 0, 0, amount, 0 FROM dated JOIN once_paid USING (order_id)
           UNION ALL SELECT order_date, 0, 0, 0, 0, daily_revenue FROM mart_daily_revenue)
SELECT *, 100 * CAST(greatest(header_revenue, line_revenue, paid_amount, mart_revenue)
                     - least(header_revenue, line_revenue, paid_amount, mart_revenue) AS DOUBLE)
          / nullif(header_revenue, 0) AS discrepancy_pct
FROM (SELECT order_date, sum(n) AS orders, coalesce(sum(header), 0) AS header_revenue,
             coalesce(sum(line), 0) AS line_revenue, coalesce(sum(paid), 0) AS paid_amount,
             coalesce(sum(mart), 0) AS mart_revenue FROM told GROUP BY order_date)""")

SALES_BY_MARKET_MONTH = f"""
WITH {_ONCE},
  customers AS ({history.REPLAY_CUSTOMER_HISTORY_SQL}), products AS ({history.SNAPSHOT_PRODUCTS_SCD2_SQL}),
  placed AS (SELECT * FROM once_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY order_id ORDER BY order_at DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
  booked AS (SELECT order_id, order_at, coalesce(
               (SELECT [country] FROM customers c WHERE c.customer_id = p.customer_id
                  AND c.valid_from <= timezone('UTC', order_at)
                  AND (c.valid_to IS NULL OR timezone('UTC', order_at) < c.valid_to)),
               (SELECT [arg_min(coalesce(country, '?'), valid_from)] FROM customers c
                WHERE c.customer_id = p.customer_id))[1] AS country
             FROM placed p WHERE order_at IS NOT NULL)
SELECT CAST(date_trunc('month', order_at) AS DATE) AS order_month, nullif(country, '?') AS country, category,
       count(DISTINCT order_id) AS orders, coalesce(sum(qty), 0) AS units, coalesce(sum(revenue), 0) AS revenue
FROM once_lines JOIN booked USING (order_id)
LEFT JOIN (SELECT product_id, category FROM products WHERE valid_to IS NULL) USING (product_id)
GROUP BY ALL"""


def _trend(table: str, raw: str, key: str) -> str:
    """Daily quality of one staging table; its failing rows are found again by id and landing time."""
    from kedai.operators.staging import STAGING_SQL

    staged = STAGING_SQL[table].replace(f"FROM {raw}", f", _ingested_at FROM {raw}")
    failing = quarantine.QUARANTINE_STG_SQL[f"quarantine_{table}"].replace(f"FROM {table}", f"FROM ({staged})")
    return f"""
SELECT '{table}' AS table_name, landed_on, rows_landed, coalesce(failed, 0) AS failed_rows,
       100.0 * coalesce(failed, 0) / rows_landed AS failed_pct, returning_rows
FROM (SELECT day AS landed_on, count(*) AS rows_landed, count(*) FILTER (WHERE id IS NOT NULL AND day > first_day)
             AS returning_rows
      FROM (SELECT {key} AS id, CAST(timezone('UTC', _ingested_at) AS DATE) AS day,
                   min(CAST(timezone('UTC', _ingested_at) AS DATE)) OVER (PARTITION BY {key}) AS first_day FROM {raw})
      GROUP BY day)
LEFT JOIN (SELECT CAST(timezone('UTC', _ingested_at) AS DATE) AS landed_on, count(*) AS failed
           FROM ({failing}) GROUP BY 1) USING (landed_on)"""


QUALITY_TREND_BY_DAY = "\nUNION ALL\n".join(_trend(*names) for names in [
    ("stg_customers", "customers_raw", "customer_id"), ("stg_products", "products_raw", "product_id"),
    ("stg_product_variants", "product_variants_raw", "variant_id"), ("stg_orders", "orders_raw", "order_id"),
    ("stg_order_items", "order_items_raw", "order_item_id"), ("stg_payments", "payments_raw", "payment_id"),
    ("stg_shipments", "shipments_raw", "shipment_id")])
