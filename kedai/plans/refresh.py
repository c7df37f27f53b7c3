"""Layer refreshes with quality gates: staging, warehouse, marts.

Each refresh rebuilds all tables of its layer and switches readers to them at once,
so a refresh that stops halfway leaves the old layer complete. Then it evaluates the
layer's checks on the *written* tables (so the checks read Parquet, not a
re-computation of the whole lineage), and decides the gate:

* staging and warehouse: on failure, write the layer's quarantine copies,
  emit an alert and fail;
* marts: on failure, emit an alert and fail; nothing is quarantined.

Column tests of staging are reported, not gating. The gate verdict is one
small aggregate of the check results (tens of rows) brought to the driver.

A failed gate raises ``GateFailed`` unless the caller asks for the summary
instead (``raise_on_failure=False``), which is how a scheduler task and an
interactive caller differ. ``refresh_layers`` builds the layers in order and
stops at the first failed gate, leaving later layers untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.operators import checks, dimensions, facts, kpis, marts, quarantine, suites
from kedai.plans.lake import Lake
from kedai.session import AS_OF

Notifier = Callable[[list[dict]], None]

SUMMARY_SCHEMA = "layer string, checks int, failed int, passed boolean, quarantined_rows bigint"


class GateFailed(RuntimeError):
    """Raised when a layer's quality gate fails; carries the layer summary."""

    def __init__(self, run: "LayerRun"):
        super().__init__(f"quality gate failed for layer {run.layer}: {run.failed} of {run.checks} checks")
        self.run = run


@dataclass
class LayerRun:
    layer: str
    checks: int
    failed: int
    passed: bool
    quarantined_rows: int
    rows_written: int
    tables: dict[str, DataFrame]

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.layer, self.checks, self.failed, self.passed, self.quarantined_rows)], SUMMARY_SCHEMA)


def _verdict(results: DataFrame) -> tuple[int, int]:
    row = results.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") != "pass").alias("bad")).first()
    return int(row["n"]), int(row["bad"])


def _alert(lake: Lake, results: DataFrame, notify: Notifier | None) -> None:
    """Store the alerts of one failed gate beside those of other layers and runs, and pass them on."""
    alerts = kpis.failure_alerts(results)
    store = lake.tables("alerts")
    folder, _ = store.write(alerts, "failure_alerts")
    store.publish(lambda last: last.adding("failure_alerts", folder))
    if notify is not None:
        notify([r.asDict() for r in store.open(folder).collect()])


def _finish(run: LayerRun, raise_on_failure: bool) -> LayerRun:
    if raise_on_failure and not run.passed:
        raise GateFailed(run)
    return run


def refresh_staging(lake: Lake, raw: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF,
                    notify: Notifier | None = None, raise_on_failure: bool = True) -> LayerRun:
    """Rebuild the seven staging tables, test and check them, gate, quarantine on failure."""
    from kedai.operators import staging

    tables, rows = lake.tables("staging").replace_all(staging.build_staging(raw, as_of))
    tests = checks.run_column_tests(tables, suites.staging_column_tests())
    lake.replace(tests, "reports", "column_tests_staging")
    results = checks.suite_results(checks.run_checks(lake.spark, tables, suites.staging_suite(), as_of))
    results = lake.replace(results, "reports", "checks_staging")
    n, bad = _verdict(results)
    quarantined = 0
    if bad:
        quarantined = lake.tables("quarantine").replace_all(
            {name: rule(tables[source]) for name, (source, rule) in quarantine.STAGING_QUARANTINE.items()})[1]
        _alert(lake, results, notify)
    run = LayerRun("staging", n, bad, bad == 0, quarantined, rows, tables)
    return _finish(run, raise_on_failure)


def build_dimensions(spark: SparkSession, staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions and the calendar from staging tables (lazy)."""
    return {
        "dim_customers": dimensions.dim_customers(staged["stg_customers"]),
        "dim_products": dimensions.dim_products(staged["stg_products"]),
        "dim_product_variants": dimensions.dim_product_variants(staged["stg_product_variants"]),
        "dim_dates": dimensions.dim_dates(spark),
    }


def build_facts(staged: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four facts from staging tables and dimensions (lazy)."""
    orders = staged["stg_orders"]
    return {
        "fct_orders": facts.fct_orders(orders, dims["dim_customers"]),
        "fct_order_items": facts.fct_order_items(staged["stg_order_items"], orders, dims["dim_products"],
                                                 dims["dim_product_variants"]),
        "fct_payments": facts.fct_payments(staged["stg_payments"], orders, dims["dim_customers"]),
        "fct_shipments": facts.fct_shipments(staged["stg_shipments"], orders),
    }


def refresh_warehouse(lake: Lake, staged: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF,
                      notify: Notifier | None = None, raise_on_failure: bool = True) -> LayerRun:
    """Rebuild dimensions and facts, check them, gate, write tagged quarantine copies on failure.

    Dimensions are written first and the facts join the written dimensions,
    so no dimension is computed twice. Both become visible together.
    """
    spark, store = lake.spark, lake.tables("warehouse")
    written = store.write_all(build_dimensions(spark, staged))
    written |= store.write_all(build_facts(staged, {name: store.open(folder) for name, (folder, _) in written.items()}))
    store.publish_folders({name: folder for name, (folder, _) in written.items()})
    tables = {name: store.open(folder) for name, (folder, _) in written.items()}
    results = checks.suite_results(checks.run_checks(spark, tables, suites.warehouse_suite(), as_of))
    results = lake.replace(results, "reports", "checks_warehouse")
    n, bad = _verdict(results)
    quarantined = 0
    if bad:
        quarantined = lake.tables("quarantine").replace_all(
            {name: rule(tables[source], as_of) for name, (source, rule) in quarantine.WAREHOUSE_QUARANTINE.items()})[1]
        _alert(lake, results, notify)
    run = LayerRun("warehouse", n, bad, bad == 0, quarantined, sum(rows for _, rows in written.values()), tables)
    return _finish(run, raise_on_failure)


def build_marts(warehouse: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF,
                totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five marts from warehouse tables (lazy); line totals are shared, and may be given."""
    fo, fi, fp, fs = (warehouse[n] for n in ("fct_orders", "fct_order_items", "fct_payments", "fct_shipments"))
    dc, dp, dv = (warehouse[n] for n in ("dim_customers", "dim_products", "dim_product_variants"))
    totals = marts.order_item_totals(fi) if totals is None else totals
    return {
        "mart_orders": marts.mart_orders(fo, totals, marts.payments_by_status(fp), dc),
        "mart_daily_revenue": marts.mart_daily_revenue(fo, totals, marts.paid_totals(fp)),
        "mart_customer_metrics": marts.mart_customer_metrics(dc, fo, totals, as_of),
        "mart_product_performance": marts.mart_product_performance(fi, fo, dp, dv),
        "mart_shipments": marts.mart_shipments(fs, fo, dc),
    }


def refresh_marts(lake: Lake, warehouse: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF,
                  notify: Notifier | None = None, raise_on_failure: bool = True,
                  paid_minimum: float = 1) -> LayerRun:
    """Rebuild the five marts, evaluate mart checks and column tests, gate and alert.

    Three marts need the line totals, which are written once.
    """
    spark = lake.spark
    totals, _ = lake.stage(marts.order_item_totals(warehouse["fct_order_items"]), "order_item_totals")
    tables, rows = lake.tables("marts").replace_all(build_marts(warehouse, as_of, totals))
    suite = checks.suite_results(checks.run_checks(spark, tables, suites.marts_suite(paid_minimum), as_of))
    tests = checks.run_column_tests(tables, suites.mart_column_tests())
    results = suite.unionByName(kpis.column_tests_as_results(tests, "marts"))
    results = lake.replace(results, "reports", "checks_marts")
    n, bad = _verdict(results)
    if bad:
        _alert(lake, results, notify)
    run = LayerRun("marts", n, bad, bad == 0, 0, rows, tables)
    return _finish(run, raise_on_failure)


LAYERS_SCHEMA = "layer string, built boolean, rows_written bigint, passed boolean"


def refresh_layers(lake: Lake, raw: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF,
                   notify: Notifier | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Staging, warehouse and marts in order, each gated; stop at the first failed gate.

    Returns one row per layer: whether it was built, rows written and its gate
    verdict (NULL when not built). With ``raise_on_failure`` the summary is
    written to ``reports/layered_refresh`` first and then ``GateFailed`` is
    raised, so the run as a whole fails.
    """
    spark = lake.spark
    runs: list[LayerRun] = []
    stage = refresh_staging(lake, raw, as_of, notify, raise_on_failure=False)
    runs.append(stage)
    if stage.passed:
        ware = refresh_warehouse(lake, stage.tables, as_of, notify, raise_on_failure=False)
        runs.append(ware)
        if ware.passed:
            runs.append(refresh_marts(lake, ware.tables, as_of, notify, raise_on_failure=False))
    done = {r.layer: r for r in runs}
    rows = []
    for layer in ("staging", "warehouse", "marts"):
        r = done.get(layer)
        rows.append((layer, r is not None, r.rows_written if r else 0, r.passed if r else None))
    summary = lake.replace(spark.createDataFrame(rows, LAYERS_SCHEMA), "reports", "layered_refresh")
    failed = [r for r in runs if not r.passed]
    if raise_on_failure and failed:
        raise GateFailed(failed[0])
    return summary
