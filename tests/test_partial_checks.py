"""Checks from partial results against full scans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kedai import jobs
from kedai.operators import checks, staging, suites
from kedai.plans.check_runs import run_on_new_rows
from kedai.plans.table_sets import TableSet
from kedai.sources.tables import read_raw


def by_check(rows, *key):
    return {tuple(row[k] for k in key): (row["value"], row["outcome"]) for row in rows}


def same(got, wanted):
    assert got.keys() == wanted.keys()
    for key, (value, outcome) in wanted.items():
        assert got[key][1] == outcome and got[key][0] == pytest.approx(value), key


def test_history_equals_scans_at_that_time(spark, small_dir):
    history = jobs.check_history_by_hour(spark, small_dir).collect()
    raw = jobs._raw_tables(spark, small_dir)
    definitions = checks.checks_from_table(read_raw(spark, small_dir, "dq_checks").collect())
    times = sorted({row.run_at for row in history})
    assert len(history) == len(times) * len(definitions)
    for run_at in (times[0], times[len(times) // 3], times[-1]):
        as_of = run_at.replace(tzinfo=dt.timezone.utc)
        landed = {name: df.filter(F.col("_ingested_at") < F.lit(as_of.isoformat()).cast("timestamp")) for name, df in raw.items()}
        scan = checks.run_checks(spark, landed, definitions, as_of).collect()
        same(by_check([row for row in history if row.run_at == run_at], "check_id"), by_check(scan, "check_id"))
    last = {}
    for row in sorted(history, key=lambda row: row.run_at):
        assert row.changed == (last.get(row.check_id, row.outcome) != row.outcome)
        last[row.check_id] = row.outcome
    assert any(row.changed for row in history)


def test_runs_on_new_rows_equal_a_full_scan(spark, small_dir, tmp_path):
    raw, suite = jobs._raw_tables(spark, small_dir), suites.staging_suite()
    store, key = TableSet(spark, str(tmp_path)), ("table_name", "check_name")
    for until in ("2024-02-01", "2024-02-20", "2025-01-01"):
        landed = {name: df.filter(F.col("_ingested_at") < until) for name, df in raw.items()}
        got = run_on_new_rows(store, landed, staging.build_staging, suite)
        same(by_check(got.collect(), *key), by_check(checks.run_checks(spark, staging.build_staging(landed), suite).collect(), *key))
    version = store.last().version
    run_on_new_rows(store, raw, staging.build_staging, suite)
    assert store.last().version == version
