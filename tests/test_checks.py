"""Check metrics against brute-force Python over small built tables, odd rows included."""

import datetime as dt
import re

import pytest

from kedai.operators.checks import Check, ColumnTest, run_checks, run_column_tests, run_relationship_tests
from kedai.operators import suites

AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

ROWS = [
    (1, "a@b.co", "Ann", dt.datetime(2024, 3, 30, 12), 10.0),
    (1, "a@b.co", "Ann", dt.datetime(2024, 3, 30, 12), 10.0),
    (1, "x", "B", None, -2.5),
    (2, "", None, dt.datetime(2024, 1, 1), None),
    (None, None, "  ", None, 7.0),
    (3, "c@d.ef", "Chris", dt.datetime(2024, 4, 2), 0.0),
]
SCHEMA = "id bigint, email string, name string, ts timestamp_ntz, amount double"


def brute(metric, col, options=()):
    idx = {"id": 0, "email": 1, "name": 2, "ts": 3, "amount": 4}
    vals = [r[idx[col]] for r in ROWS] if col else None
    rows = len(ROWS)
    nn = [v for v in vals if v is not None] if col else None
    if metric == "row_count":
        return rows
    if metric == "missing_count":
        return sum(v is None for v in vals)
    if metric == "missing_percent":
        return 100.0 * sum(v is None for v in vals) / rows
    if metric == "duplicate_count":
        return sum(1 for v in set(nn) if nn.count(v) > 1)
    if metric == "unique_count":
        return len(set(nn))
    if metric == "invalid_count_values":
        return sum(str(v) not in options for v in nn)
    if metric == "invalid_percent":
        return 100.0 * sum(str(v) not in options for v in nn) / rows
    if metric == "invalid_count_regex":
        return sum(re.search(options[0], str(v)) is None for v in nn)
    if metric == "invalid_count_length":
        return sum(len(str(v)) < int(options[0]) for v in nn)
    if metric == "invalid_count_range":
        return sum(float(v) <= float(options[0]) for v in nn)
    if metric == "min_value":
        return min(nn)
    if metric == "max_value":
        return max(nn)
    if metric == "avg_value":
        return sum(nn) / len(nn)
    if metric == "avg_length":
        return sum(len(v) for v in nn) / len(nn)
    if metric == "freshness_days":
        newest = max(nn).replace(tzinfo=dt.timezone.utc)
        return (AS_OF - newest).total_seconds() / 86400
    raise ValueError(metric)


CASES = [
    ("row_count", None, ()), ("missing_count", "email", ()), ("missing_percent", "name", ()),
    ("duplicate_count", "id", ()), ("unique_count", "id", ()), ("duplicate_count", "email", ()),
    ("invalid_count_values", "email", ("a@b.co", "x")), ("invalid_percent", "id", ("1", "2")),
    ("invalid_count_regex", "email", (r"^[^@]+@[^@]+\.[^@]+$",)), ("invalid_count_length", "name", ("2",)),
    ("invalid_count_range", "amount", ("0",)), ("min_value", "amount", ()), ("max_value", "id", ()),
    ("avg_value", "amount", ()), ("avg_length", "name", ()), ("freshness_days", "ts", ()),
]


def test_metrics_equal_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    checks = [Check("t", m, c, ">=", 0, o, "test") for m, c, o in CASES]
    got = {(r["metric"], r["column_name"]): r["value"] for r in run_checks(spark, {"t": df}, checks, AS_OF).collect()}
    for m, c, o in CASES:
        assert got[(m, c)] == pytest.approx(brute(m, c, o)), (m, c)


def test_missing_table_and_column_are_errors(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    checks = [Check("nope", "row_count", None, ">", 0), Check("t", "missing_count", "gone", "=", 0),
              Check("t", "row_count", None, ">", 0)]
    out = {r["table_name"] + ":" + r["metric"] + ":" + str(r["column_name"]): (r["value"], r["outcome"])
           for r in run_checks(spark, {"t": df}, checks, AS_OF).collect()}
    assert out["nope:row_count:None"] == (None, "error")
    assert out["t:missing_count:gone"] == (None, "error")
    assert out["t:row_count:None"] == (6.0, "pass")


def test_empty_table_outcomes(spark):
    df = spark.createDataFrame([], SCHEMA)
    checks = [Check("t", "row_count", None, ">", 0), Check("t", "min_value", "amount", ">=", 0),
              Check("t", "missing_count", "id", "=", 0), Check("t", "duplicate_count", "id", "=", 0)]
    out = {r["metric"]: r["outcome"] for r in run_checks(spark, {"t": df}, checks, AS_OF).collect()}
    assert out == {"row_count": "fail", "min_value": "fail", "missing_count": "pass", "duplicate_count": "pass"}


def test_duplicates_count_values_not_surplus_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "v bigint")
    checks = [Check("t", "duplicate_count", "v", "=", 0), Check("t", "unique_count", "v", "=", 0),
              Check("t", "missing_count", "v", "=", 0)]
    out = {r["metric"]: r["value"] for r in run_checks(spark, {"t": df}, checks, AS_OF).collect()}
    assert out == {"duplicate_count": 1.0, "unique_count": 2.0, "missing_count": 2.0}


def test_column_tests(spark):
    df = spark.createDataFrame([("SG", 1), ("XX", 1), ("XX", None), (None, 2), ("my", 3)], "c string, k bigint")
    tests = [ColumnTest("t", "c", "accepted_values", ("SG", "MY")), ColumnTest("t", "k", "not_null"),
             ColumnTest("t", "k", "unique")]
    out = {r["test"]: (r["failures"], r["outcome"]) for r in run_column_tests({"t": df}, tests).collect()}
    assert out == {"accepted_values": (2, "fail"), "not_null": (1, "fail"), "unique": (1, "fail")}


def test_suite_sizes():
    assert len(suites.staging_suite()) == 51
    assert len(suites.warehouse_suite()) == 45
    assert sum(1 for t in suites.staging_column_tests() if t.test == "not_null") == 54
    assert len(suites.mart_column_tests()) == 46
    assert [len(s()) for s in (suites.stg_customers_suite, suites.stg_orders_suite, suites.stg_order_items_suite,
                               suites.stg_payments_suite, suites.stg_products_suite,
                               suites.stg_product_variants_suite, suites.stg_shipments_suite)] == [10, 10, 12, 10, 7,
                                                                                                  12, 7]
    assert len(suites.marts_suite()) == 29


def test_check_table_definitions_run(spark, odd_dir):
    from kedai import jobs

    out = jobs.run_checks(spark, odd_dir).collect()
    assert len(out) == 48
    errors = {r["check_name"] for r in out if r["outcome"] == "error"}
    assert errors == {"missing_table", "missing_column"}


def test_surrogate_keys_are_counted_as_bytes(spark):
    key = "4142434445464748494a4b4c4d4e4f50"
    # The fourth value is the text that the bytes of the first one spell.
    values = [key, key, key.upper(), bytes.fromhex(key).decode(), "1", "1", "z" * 32, None]
    df = spark.createDataFrame([(v, "x") for v in values], "k string, other string")
    suite = [Check("t", metric, column, ">", 0) for column in ("k", "other") for metric in ("unique_count", "duplicate_count")]
    results = run_checks(spark, {"t": df}, suite)
    assert "unhex" in results._jdf.queryExecution().executedPlan().toString()
    assert {(r["column_name"], r["metric"]): r["value"] for r in results.collect()} == {
        ("k", "unique_count"): 5, ("k", "duplicate_count"): 2, ("other", "unique_count"): 1, ("other", "duplicate_count"): 1}


def test_failing_rows_of_column_tests(spark):
    from kedai.operators.checks import (accepted_values_failures, not_null_failures, relationship_failures,
                                        unique_failures)

    child = spark.createDataFrame([(1, "SG"), (2, "XX"), (2, "XX"), (None, "sg"), (9, None)], "p bigint, c string")
    parent = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    assert not_null_failures(child, "p").count() == 1
    assert sorted(tuple(r) for r in unique_failures(child, "p").collect()) == [(2, 2)]
    assert sorted(tuple(r) for r in accepted_values_failures(child, "c", ["SG"]).collect()) == [("XX", 2), ("sg", 1)]
    assert [r["p"] for r in relationship_failures(child, "p", parent, "k").collect()] == [9]


def test_without_allowed_values_every_value_is_invalid(spark):
    table = spark.createDataFrame([("x",), ("y",), (None,)], "code string")
    checks = [Check("t", "invalid_count_values", "code", "=", 0)]
    assert run_checks(spark, {"t": table}, checks).first()["value"] == 2


def test_relationships_count_orphans_and_unique_counts_repeated_keys(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "parent_id int")
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id int")
    tables = {"child": child, "parent": parent}
    assert run_relationship_tests(tables, [("child", "parent_id", "parent", "id")]).first()["failures"] == 2
    assert run_column_tests(tables, [ColumnTest("parent", "id", "unique")]).first()["failures"] == 1


def test_warehouse_column_tests_cover_all_tables(spark, small_dir):
    from kedai import jobs

    got = jobs.column_tests_warehouse(spark, small_dir).collect()
    kinds = [row["test"] for row in got]
    assert [kinds.count(k) for k in ("not_null", "unique", "relationships")] == [24, 7, 9]
