"""Declarative data-quality checks evaluated as fused Spark aggregates.

A ``Check`` names a table, a metric, a column, a comparator and a threshold.
``run_checks`` evaluates any list of them with one pass per table:

* every scalar metric of a table (counts, missing and invalid counts and
  percentages, extremes, means, lengths, freshness) becomes one expression
  of a single ``agg``, whose one-row result is turned into one row per check
  with ``inline``;
* distinct-value metrics (``unique_count``, ``duplicate_count``) of a table
  share one shuffle: the checked columns are unpivoted into (column, value)
  pairs, counted per pair, and summarised per column;
* a check naming a missing table or column yields outcome ``error`` with a
  NULL value instead of failing the run.

Outcomes compare the unrounded value with the threshold; a NULL value fails.
The check list itself is a small declaration (tens of rows), so it is held
on the driver; the data never is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.session import AS_OF

COMPARATORS = ("=", "<", "<=", ">", ">=")

SCALAR_METRICS = {
    "row_count", "missing_count", "missing_percent", "invalid_count_values", "invalid_percent",
    "invalid_count_regex", "invalid_count_length", "invalid_count_range", "min_value", "max_value",
    "avg_value", "avg_length", "freshness_days",
}
DISTINCT_METRICS = {"unique_count", "duplicate_count"}
FAILING_ROW_METRICS = {
    "missing_count", "missing_percent", "invalid_count_values", "invalid_percent", "invalid_count_regex",
    "invalid_count_length", "invalid_count_range",
}


@dataclass(frozen=True)
class Check:
    """One declared check. ``options`` holds allowed values, a pattern, a length or a bound."""

    table_name: str
    metric: str
    column_name: str | None
    comparator: str
    threshold: float
    options: tuple[str, ...] = ()
    layer: str = ""
    check_name: str | None = None
    check_id: int | None = None

    def __post_init__(self):
        if self.comparator not in COMPARATORS:
            raise ValueError(f"unknown comparator {self.comparator!r}")
        if self.metric not in SCALAR_METRICS | DISTINCT_METRICS:
            raise ValueError(f"unknown metric {self.metric!r}")

    @property
    def name(self) -> str:
        if self.check_name:
            return self.check_name
        return self.metric if self.column_name is None else f"{self.metric}:{self.column_name}"


RESULT_SCHEMA = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("comparator", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields] + ["outcome"]
SUITE_COLUMNS = RESULT_COLUMNS[1:]


def sql_string(value: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _as_of_sql(as_of: dt.datetime) -> str:
    return f"TIMESTAMP {sql_string(as_of.astimezone(dt.timezone.utc).isoformat())}"


def failing_row_sql(check: Check) -> str | None:
    """The condition of the rows that a counting metric counts; None for other metrics."""
    m = check.metric
    if m not in FAILING_ROW_METRICS:
        return None
    c = sql_ident(check.column_name)
    text = f"CAST({c} AS STRING)"
    if m in ("missing_count", "missing_percent"):
        return f"{c} IS NULL"
    if m in ("invalid_count_values", "invalid_percent"):
        allowed = ", ".join(sql_string(v) for v in check.options)
        # Without any allowed value, every value is invalid.
        return f"{c} IS NOT NULL AND " + (f"NOT ({text} IN ({allowed}))" if allowed else "TRUE")
    if m == "invalid_count_regex":
        return f"{c} IS NOT NULL AND NOT ({text} RLIKE {sql_string(check.options[0])})"
    if m == "invalid_count_length":
        return f"{c} IS NOT NULL AND length({text}) < {int(float(check.options[0]))}"
    return f"{c} IS NOT NULL AND CAST({c} AS DOUBLE) <= {float(check.options[0])!r}"


def metric_sql(check: Check, as_of: dt.datetime = AS_OF) -> str:
    """The aggregate expression of a scalar metric as Spark SQL text, typed double.

    Checks are compiled to SQL expression text rather than nested Column
    calls: one expression per check keeps plan construction cheap when a
    suite has hundreds of checks.
    """
    m = check.metric
    rows = "CAST(count(1) AS DOUBLE)"
    if m == "row_count":
        return rows
    if m in FAILING_ROW_METRICS:
        failing = f"CAST(count_if({failing_row_sql(check)}) AS DOUBLE)"
        return f"try_divide({failing} * 100.0, {rows})" if m.endswith("_percent") else failing
    c = sql_ident(check.column_name)
    text = f"CAST({c} AS STRING)"
    if m in ("min_value", "max_value", "avg_value"):
        fn = {"min_value": "min", "max_value": "max", "avg_value": "avg"}[m]
        return f"CAST({fn}(CAST({c} AS DOUBLE)) AS DOUBLE)"
    if m == "avg_length":
        return f"CAST(avg(length({text})) AS DOUBLE)"
    if m == "freshness_days":
        return (f"CAST(unix_micros({_as_of_sql(as_of)}) - unix_micros(CAST(max({c}) AS TIMESTAMP)) AS DOUBLE)"
                f" / 86400000000.0")
    raise ValueError(m)


def metric_expr(check: Check, as_of: dt.datetime = AS_OF) -> Column:
    """The aggregate expression of a scalar metric, as a double ``Column``."""
    return F.expr(metric_sql(check, as_of))


def _result_sql(check: Check, value: str) -> str:
    """A result row as a ``named_struct`` SQL expression around the value expression."""
    threshold = float(check.threshold)
    column = "CAST(NULL AS STRING)" if check.column_name is None else sql_string(check.column_name)
    check_id = "CAST(NULL AS BIGINT)" if check.check_id is None else f"CAST({int(check.check_id)} AS BIGINT)"
    return (
        f"named_struct('check_id', {check_id}, 'layer', {sql_string(check.layer)}, "
        f"'table_name', {sql_string(check.table_name)}, 'check_name', {sql_string(check.name)}, "
        f"'metric', {sql_string(check.metric)}, 'column_name', {column}, 'value', {value}, "
        f"'comparator', {sql_string(check.comparator)}, 'threshold', CAST({threshold!r} AS DOUBLE), "
        f"'outcome', CASE WHEN {value} {check.comparator} {threshold!r} THEN 'pass' ELSE 'fail' END)"
    )


def _scalar_results(df: DataFrame, checks: Sequence[Check], as_of: dt.datetime) -> DataFrame:
    """All scalar checks of one table in one aggregate, then one row per check."""
    one_row = df.agg(*[F.expr(f"{metric_sql(c, as_of)} AS v{i}") for i, c in enumerate(checks)])
    structs = ", ".join(_result_sql(c, f"v{i}") for i, c in enumerate(checks))
    return one_row.selectExpr(f"inline(array({structs}))")


def _distinct_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Distinct-value checks of one table over a single shuffle of (column, value) pairs.

    Values are counted per (column, value) with map-side partial counts, then
    one global aggregate yields every column's distinct and repeated-value
    counts, so a column without values still gets zeros. Surrogate keys, which are
    hexadecimal text, are shuffled as the bytes that they stand for.
    """
    columns = sorted({c.column_name for c in checks})
    pairs = ", ".join(
        f"named_struct('place', {i}, 'value', CAST({sql_ident(n)} AS STRING))" for i, n in enumerate(columns))
    is_key = "length(value) = 32 AND lower(hex(unhex(value))) = value"
    per_value = (df.selectExpr(f"inline(array({pairs}))").where("value IS NOT NULL")
                 .selectExpr("place", f"CASE WHEN {is_key} THEN unhex(value) END AS key",
                             f"CASE WHEN {is_key} THEN NULL ELSE value END AS text")
                 .groupBy("place", "key", "text").agg(F.expr("count(1) AS n")))
    aggs = []
    for i, name in enumerate(columns):
        mine = f"place = {i}"
        aggs += [F.expr(f"CAST(count_if({mine}) AS DOUBLE) AS u{i}"),
                 F.expr(f"CAST(count_if({mine} AND n > 1) AS DOUBLE) AS d{i}")]
    one = per_value.agg(*aggs)
    index = {name: i for i, name in enumerate(columns)}
    structs = ", ".join(
        _result_sql(c, ("u" if c.metric == "unique_count" else "d") + str(index[c.column_name])) for c in checks)
    return one.selectExpr(f"inline(array({structs}))")


def _error_rows(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (c.check_id, c.layer, c.table_name, c.name, c.metric, c.column_name, None, c.comparator,
         float(c.threshold), "error")
        for c in checks
    ]
    schema = T.StructType(RESULT_SCHEMA.fields + [T.StructField("outcome", T.StringType())])
    return spark.createDataFrame(rows, schema)


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Iterable[Check],
               as_of: dt.datetime = AS_OF) -> DataFrame:
    """Evaluate ``checks`` against ``tables``: one result row per check.

    Columns: check_id, layer, table_name, check_name, metric, column_name,
    value, comparator, threshold, outcome.
    """
    checks = list(checks)
    parts: list[DataFrame] = []
    errors: list[Check] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table_name, []).append(c)
    for table, table_checks in by_table.items():
        df = tables.get(table)
        if df is None:
            errors.extend(table_checks)
            continue
        present = set(df.columns)
        ok = [c for c in table_checks if c.column_name is None or c.column_name in present]
        errors.extend(c for c in table_checks if c not in ok)
        scalar = [c for c in ok if c.metric in SCALAR_METRICS]
        distinct = [c for c in ok if c.metric in DISTINCT_METRICS]
        if scalar:
            parts.append(_scalar_results(df, scalar, as_of))
        if distinct:
            parts.append(_distinct_results(df, distinct))
    if errors or not parts:
        parts.append(_error_rows(spark, errors))
    return reduce(DataFrame.unionByName, parts).select(*RESULT_COLUMNS)


def suite_results(results: DataFrame) -> DataFrame:
    """Suite layout: the result columns without ``check_id``."""
    return results.select(*SUITE_COLUMNS)


def checks_from_table(rows: Iterable) -> list[Check]:
    """Checks from rows of a check-definition table (check_id, layer, table_name, ...)."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        out.append(Check(
            table_name=d["table_name"], metric=d["metric"], column_name=d.get("column_name"),
            comparator=d["comparator"], threshold=float(d["threshold"]),
            options=tuple(d.get("options") or ()), layer=d.get("layer") or "",
            check_name=d.get("check_name"), check_id=d.get("check_id"),
        ))
    return out


def gate_passed(results: DataFrame) -> bool:
    """True when every result passed (one small aggregate, one value to the driver)."""
    row = results.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") != "pass").alias("bad")).first()
    return row["bad"] == 0


# Column tests ------------------------------------------------------------------
@dataclass(frozen=True)
class ColumnTest:
    """A column test: ``not_null``, ``unique`` or ``accepted_values``."""

    table_name: str
    column_name: str
    test: str
    values: tuple[str, ...] = field(default=())


COLUMN_TEST_COLUMNS = ["table_name", "column_name", "test", "failures", "outcome"]


def _test_sql(t: ColumnTest, failures: str) -> str:
    return (f"named_struct('table_name', {sql_string(t.table_name)}, 'column_name', {sql_string(t.column_name)}, "
            f"'test', {sql_string(t.test)}, 'failures', CAST({failures} AS BIGINT), "
            f"'outcome', CASE WHEN {failures} = 0 THEN 'pass' ELSE 'fail' END)")


def as_check(test: ColumnTest, layer: str) -> Check:
    """The check that counts the failures of a non-NULL or unique test, so that it can share a pass with other checks."""
    metric = {"not_null": "missing_count", "unique": "duplicate_count"}[test.test]
    return Check(test.table_name, metric, test.column_name, "=", 0, layer=layer, check_name=f"{test.test}:{test.column_name}")


def run_column_tests(tables: Mapping[str, DataFrame], tests: Iterable[ColumnTest]) -> DataFrame:
    """One row per test with the number of failures.

    ``not_null`` counts NULL rows; ``accepted_values`` counts distinct
    non-NULL values outside the list; ``unique`` counts distinct non-NULL
    values occurring more than once. Per table, NULL and accepted-value
    tests share one aggregate and unique tests one shuffle.
    """
    by_table: dict[str, list[ColumnTest]] = {}
    for t in tests:
        by_table.setdefault(t.table_name, []).append(t)
    parts = []
    for table, ts in by_table.items():
        df = tables[table]
        simple = [t for t in ts if t.test in ("not_null", "accepted_values")]
        unique = [t for t in ts if t.test == "unique"]
        if simple:
            aggs = []
            for i, t in enumerate(simple):
                c = sql_ident(t.column_name)
                if t.test == "not_null":
                    aggs.append(F.expr(f"count_if({c} IS NULL) AS f{i}"))
                else:
                    allowed = ", ".join(sql_string(v) for v in t.values)
                    aggs.append(F.expr(f"count(DISTINCT CASE WHEN NOT ({c} IN ({allowed})) THEN {c} END) AS f{i}"))
            structs = ", ".join(_test_sql(t, f"f{i}") for i, t in enumerate(simple))
            parts.append(df.agg(*aggs).selectExpr(f"inline(array({structs}))"))
        for t in unique:
            c = sql_ident(t.column_name)
            dup = (df.where(f"{c} IS NOT NULL").groupBy(t.column_name).agg(F.expr("count(1) AS n"))
                   .agg(F.expr("count_if(n > 1) AS f")))
            parts.append(dup.selectExpr(f"inline(array({_test_sql(t, 'f')}))"))
    return reduce(DataFrame.unionByName, parts).select(*COLUMN_TEST_COLUMNS)


# Failing rows of column tests ------------------------------------------------------
def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL (the test passes when this is empty)."""
    return df.where(f"{sql_ident(column)} IS NULL")


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with its row count."""
    return (df.where(f"{sql_ident(column)} IS NOT NULL").groupBy(column)
            .agg(F.expr("count(1) AS n_records")).where("n_records > 1"))


def accepted_values_failures(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-NULL value of ``column`` outside ``values``, with its row count."""
    allowed = ", ".join(sql_string(v) for v in values)
    return (df.where(f"{sql_ident(column)} IS NOT NULL AND NOT ({sql_ident(column)} IN ({allowed}))")
            .groupBy(column).agg(F.expr("count(1) AS n_records")))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``key`` of ``parent``.

    The parent side is reduced to its distinct keys before the anti-join.
    """
    keys = parent.select(F.col(key).alias("_parent_key")).where("_parent_key IS NOT NULL").distinct()
    present = child.where(f"{sql_ident(column)} IS NOT NULL")
    return present.join(keys, present[column] == keys["_parent_key"], "left_anti")


def run_relationship_tests(tables: Mapping[str, DataFrame], relations: Iterable[Sequence[str]]) -> DataFrame:
    """One row per (table, column, parent table, parent key) with the number of rows that point at no parent."""
    parts = []
    for table, column, parent, key in relations:
        orphans = relationship_failures(tables[table], column, tables[parent], key).agg(F.expr("count(1) AS f"))
        parts.append(orphans.selectExpr(f"inline(array({_test_sql(ColumnTest(table, column, 'relationships'), 'f')}))"))
    return reduce(DataFrame.unionByName, parts).select(*COLUMN_TEST_COLUMNS)
