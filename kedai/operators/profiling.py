"""Profiles of the raw tables: column metrics, repeated ids, invalid codes, orphans.

Every profile is computed per table in as few passes as the metric allows:

* scalar metrics of all columns of a table share one aggregate;
* exact distinct and duplicate counts of all columns share one shuffle of
  (column, value) pairs, combined map-side so that a hot value (one id on a
  third of the rows) costs one partial count per task, not a third of the data;
* orphan checks pre-aggregate the child side to (value, rows) before the
  anti-join, so a hot foreign key is one row by the time it is shuffled;
* the approximate profile replaces exact distinct counts and medians with
  HyperLogLog++ and a quantile sketch: one aggregate, no shuffle of values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.schemas import ENVELOPE_COLUMNS
from kedai.session import AS_OF

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)

METRIC_COLUMNS = [
    "table_name", "column_name", "row_count", "missing_count", "missing_percent", "unique_count",
    "duplicate_count", "min_value", "max_value", "avg_value", "avg_length", "freshness_days",
]


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC):
        return "number"
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, TIMES):
        return "time"
    return "other"


def _business_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in ENVELOPE_COLUMNS]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _s(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-NULL values and how many of them occur more than once.

    One shuffle of (column, value) pairs with map-side partial counts, then a
    small aggregate per column.
    """
    pairs = ", ".join(f"named_struct('column_name', {_s(c)}, 'value', CAST({_q(c)} AS STRING))" for c in columns)
    per_value = (df.selectExpr(f"inline(array({pairs}))").where("value IS NOT NULL")
                 .groupBy("column_name", "value").agg(F.expr("count(1) AS n")))
    return per_value.groupBy("column_name").agg(
        F.expr("CAST(count(1) AS BIGINT) AS unique_count"),
        F.expr("CAST(count_if(n > 1) AS BIGINT) AS duplicate_count"),
    )


def column_metrics(tables: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per table and business column with counts, extremes, means and freshness."""
    as_of_sql = f"TIMESTAMP {_s(as_of.astimezone(dt.timezone.utc).isoformat())}"
    null = "CAST(NULL AS DOUBLE)"
    parts = []
    for table, df in tables.items():
        fields = _business_fields(df)
        aggs = ["count(1) AS _rows"]
        structs = []
        for i, f in enumerate(fields):
            c, kind = _q(f.name), _kind(f.dataType)
            aggs.append(f"count_if({c} IS NULL) AS m{i}")
            lo = hi = av = length = fresh = null
            if kind == "number":
                aggs += [f"min(CAST({c} AS DOUBLE)) AS lo{i}", f"max(CAST({c} AS DOUBLE)) AS hi{i}",
                         f"avg(CAST({c} AS DOUBLE)) AS av{i}"]
                lo, hi, av = f"lo{i}", f"hi{i}", f"av{i}"
            elif kind == "text":
                aggs.append(f"CAST(avg(length({c})) AS DOUBLE) AS len{i}")
                length = f"len{i}"
            elif kind == "time":
                aggs.append(f"max(CAST({c} AS TIMESTAMP)) AS new{i}")
                fresh = f"CAST(unix_micros({as_of_sql}) - unix_micros(new{i}) AS DOUBLE) / 86400000000.0"
            structs.append(
                f"named_struct('column_name', {_s(f.name)}, 'row_count', CAST(_rows AS BIGINT), "
                f"'missing_count', CAST(m{i} AS BIGINT), "
                f"'missing_percent', try_divide(CAST(m{i} AS DOUBLE) * 100.0, CAST(_rows AS DOUBLE)), "
                f"'min_value', {lo}, 'max_value', {hi}, 'avg_value', {av}, 'avg_length', {length}, "
                f"'freshness_days', {fresh})")
        scalar = df.agg(*[F.expr(a) for a in aggs]).selectExpr(f"inline(array({', '.join(structs)}))")
        distinct = distinct_counts(df, [f.name for f in fields])
        joined = scalar.join(distinct, "column_name", "left")
        parts.append(joined.selectExpr(
            f"{_s(table)} AS table_name", "column_name", "row_count", "missing_count", "missing_percent",
            "coalesce(unique_count, CAST(0 AS BIGINT)) AS unique_count",
            "coalesce(duplicate_count, CAST(0 AS BIGINT)) AS duplicate_count",
            "min_value", "max_value", "avg_value", "avg_length", "freshness_days",
        ))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: Mapping[str, DataFrame], ids: Mapping[str, str]) -> DataFrame:
    """Every non-NULL id occurring on more than one row, with its row and version counts.

    ``versions`` counts distinct whole rows (envelope included) per id. The
    repeated ids are found first from the id column alone (a narrow,
    map-side combined count); only rows carrying one of them are then
    grouped by id and whole row, so whole rows are shuffled for the few
    repeated ids instead of for the entire table. Grouping by (id, row)
    spreads even an id held by a third of all rows over many tasks.
    """
    parts = []
    for table, df in tables.items():
        key = ids[table]
        counts = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id_value")) \
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")).filter(F.col("occurrences") > 1)
        repeated = df.join(counts.select(F.col("id_value").alias("_rep")), F.col(key) == F.col("_rep"), "left_semi")
        row = F.struct(*[F.col(c) for c in df.columns])
        versions = repeated.groupBy(F.col(key).alias("id_value"), row.alias("row")).agg(F.count(F.lit(1)).alias("n")) \
            .groupBy("id_value").agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
        joined = counts.join(versions, "id_value")
        parts.append(joined.select(F.lit(table).alias("table_name"),
                                   F.col("id_value").cast("bigint").alias("id_value"), "occurrences", "versions"))
    return reduce(DataFrame.unionByName, parts)


def invalid_values(tables: Mapping[str, DataFrame], coded: Mapping[tuple[str, str], Sequence[str]]) -> DataFrame:
    """Each non-NULL value of a coded column outside its allowed list, with its row count."""
    by_table: dict[str, list[tuple[str, Sequence[str]]]] = {}
    for (table, column), allowed in coded.items():
        by_table.setdefault(table, []).append((column, allowed))
    parts = []
    for table, specs in by_table.items():
        df = tables[table]
        bad = [
            F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
            for c, allowed in specs
        ]
        pairs = df.select(F.explode(F.array_compact(F.array(*bad))).alias("p")).select("p.*")
        counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        parts.append(counted.select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(tables: Mapping[str, DataFrame],
                relations: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Per (child table, column, parent table, column): orphan rows and distinct orphan values."""
    parts = []
    for child, child_col, parent, parent_col in relations:
        values = tables[child].filter(F.col(child_col).isNotNull()) \
            .groupBy(F.col(child_col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parents = tables[parent].select(F.col(parent_col).alias("p")).filter(F.col("p").isNotNull()).distinct()
        orphans = values.join(parents, values["v"] == parents["p"], "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
        ).select(F.lit(f"{child}.{child_col}").alias("child"), F.lit(f"{parent}.{parent_col}").alias("parent"),
                 "orphan_rows", "orphan_values"))
    return reduce(DataFrame.unionByName, parts)


def approx_column_profile(tables: Mapping[str, DataFrame], rsd: float = 0.02,
                          accuracy: int = 1_000) -> DataFrame:
    """Counts, approximate distinct values and approximate medians, one aggregate per table.

    ``rsd`` is the HyperLogLog++ relative standard deviation (0.02 keeps the
    error within 5% about 99% of the time); ``accuracy`` bounds the quantile
    sketch's rank error by 1/accuracy of the values (0.1%, well inside 1%).
    Times are profiled as epoch seconds. Sketches merge map-side, so no value
    is shuffled.
    """
    parts = []
    for table, df in tables.items():
        fields = _business_fields(df)
        aggs = ["count(1) AS _rows"]
        structs = []
        for i, f in enumerate(fields):
            c, kind = _q(f.name), _kind(f.dataType)
            aggs += [f"count_if({c} IS NULL) AS m{i}", f"approx_count_distinct({c}, {rsd!r}) AS d{i}"]
            median = "CAST(NULL AS DOUBLE)"
            if kind == "number":
                aggs.append(f"percentile_approx(CAST({c} AS DOUBLE), 0.5, {int(accuracy)}) AS q{i}")
                median = f"q{i}"
            elif kind == "time":
                seconds = f"CAST(unix_micros(CAST({c} AS TIMESTAMP)) AS DOUBLE) / 1000000.0"
                aggs.append(f"percentile_approx({seconds}, 0.5, {int(accuracy)}) AS q{i}")
                median = f"q{i}"
            structs.append(
                f"named_struct('column_name', {_s(f.name)}, 'row_count', CAST(_rows AS BIGINT), "
                f"'missing_count', CAST(m{i} AS BIGINT), 'approx_distinct', CAST(d{i} AS BIGINT), "
                f"'approx_median', CAST({median} AS DOUBLE))")
        one = df.agg(*[F.expr(a) for a in aggs])
        parts.append(one.selectExpr(f"{_s(table)} AS table_name", f"inline(array({', '.join(structs)}))"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) over views named as the raw tables.
RAW_IDS_SQL = [
    ("customers_raw", "customer_id"), ("products_raw", "product_id"),
    ("product_variants_raw", "variant_id"), ("orders_raw", "order_id"),
    ("order_items_raw", "order_item_id"), ("payments_raw", "payment_id"),
    ("shipments_raw", "shipment_id"),
]

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS id_value, count(*) AS occurrences,
       count(DISTINCT r) AS versions
FROM (SELECT {k}, {t} AS r FROM {t} WHERE {k} IS NOT NULL) GROUP BY {k} HAVING count(*) > 1"""
    for t, k in RAW_IDS_SQL
)

CODED_COLUMNS_SQL = [
    ("customers_raw", "country", ("SG", "MY", "ID", "TH")),
    ("customers_raw", "status", ("active", "inactive")),
    ("products_raw", "category", ("Electronics", "Accessories", "Audio", "Storage")),
    ("orders_raw", "status", ("paid", "pending", "cancelled")),
    ("orders_raw", "currency", ("SGD", "MYR", "IDR", "THB")),
    ("payments_raw", "method", ("CreditCard", "EWallet", "PayNow", "PayLater")),
    ("payments_raw", "status", ("paid", "pending", "failed", "refunded")),
    ("shipments_raw", "service", ("Standard", "Express")),
    ("shipments_raw", "status", ("processing", "shipped")),
]

INVALID_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN ({", ".join(repr(v) for v in vals)}) GROUP BY {c}"""
    for t, c, vals in CODED_COLUMNS_SQL
)

RELATIONS_SQL = [
    ("orders_raw", "customer_id", "customers_raw", "customer_id"),
    ("order_items_raw", "order_id", "orders_raw", "order_id"),
    ("payments_raw", "order_id", "orders_raw", "order_id"),
    ("shipments_raw", "order_id", "orders_raw", "order_id"),
    ("order_items_raw", "product_id", "products_raw", "product_id"),
    ("product_variants_raw", "product_id", "products_raw", "product_id"),
    ("order_items_raw", "variant_id", "product_variants_raw", "variant_id"),
]

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS orphan_rows,
       count(DISTINCT {cc}) AS orphan_values
FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"""
    for ct, cc, pt, pc in RELATIONS_SQL
)


def late_arrival_profile(tables: Mapping[str, DataFrame], event_times: Mapping[str, str],
                         late_after_hours: float = 1.0, accuracy: int = 10_000) -> DataFrame:
    """Landing delay per raw table and source: how late rows arrive after their event.

    The delay is ``_ingested_at`` minus the event time in hours. Per table and
    ``_source``: rows, rows with an event time, rows later than
    ``late_after_hours``, mean and maximum delay, and sketched median and 95th
    percentile (rank error at most 1/``accuracy``). This sizes the late-data
    window a stream needs. One aggregate per table, combined map-side.
    """
    parts = []
    for table, column in event_times.items():
        delay = (f"CAST(unix_micros(_ingested_at) - unix_micros(CAST({_q(column)} AS TIMESTAMP)) AS DOUBLE)"
                 f" / 3600000000.0")
        per_source = tables[table].selectExpr("_source", f"{delay} AS delay").groupBy("_source").agg(
            F.expr("CAST(count(1) AS BIGINT) AS rows"),
            F.expr("CAST(count(delay) AS BIGINT) AS timed_rows"),
            F.expr(f"CAST(count_if(delay > {float(late_after_hours)!r}) AS BIGINT) AS late_rows"),
            F.expr("avg(delay) AS avg_delay_hours"),
            F.expr(f"percentile_approx(delay, 0.5, {int(accuracy)}) AS p50_delay_hours"),
            F.expr(f"percentile_approx(delay, 0.95, {int(accuracy)}) AS p95_delay_hours"),
            F.expr("max(delay) AS max_delay_hours"),
        )
        parts.append(per_source.selectExpr(f"{_s(table)} AS table_name", "_source AS source", "rows", "timed_rows",
                                           "late_rows", "avg_delay_hours", "p50_delay_hours", "p95_delay_hours",
                                           "max_delay_hours"))
    return reduce(DataFrame.unionByName, parts)


def orphan_share_by_day(orders: DataFrame, children: Mapping[str, DataFrame], key: str = "order_id") -> DataFrame:
    """Per landing day and child table: how many rows point at an order not landed yet, or never.

    A child row (non-NULL ``key``) is an orphan at landing when no order with
    its id had landed by the child's own landing time, and a final orphan
    when no such order landed at all; the difference is the share that only
    lagged. Each order id is reduced to its first landing time (a map-side
    combined aggregate), so the lookup is an equi-join, not a range join.
    """
    first = orders.where(f"{_q(key)} IS NOT NULL").groupBy(F.col(key).alias("_parent")) \
        .agg(F.expr("min(_ingested_at) AS _first_landed"))
    parts = []
    for table, df in children.items():
        rows = df.where(f"{_q(key)} IS NOT NULL").select(F.col(key).alias("_child"), "_ingested_at")
        joined = rows.join(first, rows["_child"] == first["_parent"], "left")
        per_day = joined.groupBy(F.expr("CAST(_ingested_at AS DATE) AS landing_date")).agg(
            F.expr("CAST(count(1) AS BIGINT) AS rows"),
            F.expr("CAST(count_if(_first_landed IS NULL OR _first_landed > _ingested_at) AS BIGINT) "
                   "AS orphan_at_landing"),
            F.expr("CAST(count_if(_first_landed IS NULL) AS BIGINT) AS orphan_final"),
        )
        parts.append(per_day.selectExpr(
            "landing_date", f"{_s(table)} AS table_name", "rows", "orphan_at_landing", "orphan_final",
            "orphan_at_landing / rows AS share_at_landing", "orphan_final / rows AS share_final"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_SHARE_BY_DAY_SQL = "\nUNION ALL\n".join(f"""
SELECT CAST(timezone('UTC', c._ingested_at) AS DATE) AS landing_date, '{t}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE p.first_landed IS NULL OR p.first_landed > c._ingested_at) AS orphan_at_landing,
       count(*) FILTER (WHERE p.first_landed IS NULL) AS orphan_final,
       count(*) FILTER (WHERE p.first_landed IS NULL OR p.first_landed > c._ingested_at) / count(*)
         AS share_at_landing,
       count(*) FILTER (WHERE p.first_landed IS NULL) / count(*) AS share_final
FROM {t} c
LEFT JOIN (SELECT order_id, min(_ingested_at) AS first_landed FROM orders_raw WHERE order_id IS NOT NULL
           GROUP BY order_id) p ON c.order_id = p.order_id
WHERE c.order_id IS NOT NULL
GROUP BY 1""" for t in ("order_items_raw", "payments_raw", "shipments_raw"))
