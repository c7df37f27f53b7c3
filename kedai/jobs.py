"""Runnable jobs: each takes a session and a folder of raw Parquet tables.

These are the entry points a scheduler or a notebook calls. Each reads the raw
landing tables from ``folder`` (one ``<name>.parquet`` per table), builds the
models lazily and returns the job's result as a DataFrame; jobs with side
effects (ledgers, table versions, streams) write under the lake root
described in ``kedai.plans.lake``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.operators import (
    checks,
    dimensions,
    history,
    kpis,
    marts,
    partial_checks,
    profiling,
    quarantine,
    reports,
    staging,
    suites,
)
from kedai.plans import check_runs, history_runs, incremental, refresh
from kedai.plans.lake import Lake
from kedai.plans.models import Models
from kedai.plans.table_sets import Commit, Part
from kedai.schemas import BRONZE_SCHEMAS, LEDGER_OF, LEDGER_SCHEMAS, RAW_IDS, RAW_TABLES
from kedai.session import AS_OF, ensure_utc, lit_instant
from kedai.sources import jdbc, synthetic
from kedai.sources.bronze import Bronze
from kedai.sources.tables import read_raw, stored_schema


def models_for(spark: SparkSession, folder: str, as_of=AS_OF) -> Models:
    """The lazily built model graph over the raw tables in ``folder``."""
    ensure_utc(spark)
    raw = {name: read_raw(spark, folder, name) for name in RAW_TABLES}
    return Models(spark, raw, as_of)


FACT_TABLES = ("fct_orders", "fct_order_items", "fct_payments", "fct_shipments")
# What marts need of the facts that they only add up.
MART_INPUTS = {"fct_order_items": ["order_key", "product_key", "variant_key", "quantity", "unit_price"],
               "fct_payments": ["order_id", "status", "amount"]}


def written_models(spark: SparkSession, folder: str, *later: str, for_marts: bool = False) -> Models:
    """As ``models_for``, with facts written once, for jobs that read them several times.

    The models named in ``later`` are written too, each from those before it. With
    ``for_marts``, facts get only the columns that marts are built from.
    """
    m, lake = models_for(spark, folder), Lake.default(spark)
    for names in (FACT_TABLES, *[(name,) for name in later]):
        tables = [getattr(m, name).select(*(MART_INPUTS.get(name, "*") if for_marts else "*")) for name in names]
        # The tables don't depend on each other, so their writes share the cluster.
        with ThreadPoolExecutor(len(names)) as pool:
            written = [table for table, _ in pool.map(lake.stage, tables, names)]
        m = Models(spark, m.raw, m.as_of, m.overrides | dict(zip(names, written)))
    return m


# Staging ---------------------------------------------------------------------
def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, tidied customer profiles, one row per landed row."""
    return models_for(spark, folder).stg_customers


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order headers with whole-number totals."""
    return models_for(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines with whole-number money."""
    return models_for(spark, folder).stg_order_items


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed catalogue entries."""
    return models_for(spark, folder).stg_products


def stg_product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed variants with whole-number price and cost."""
    return models_for(spark, folder).stg_product_variants


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed payment attempts with whole-number amounts."""
    return models_for(spark, folder).stg_payments


def stg_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed shipments."""
    return models_for(spark, folder).stg_shipments


# Warehouse -------------------------------------------------------------------
def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with hashed keys."""
    return models_for(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with hashed keys."""
    return models_for(spark, folder).dim_products


def dim_product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variant dimension with hashed keys."""
    return models_for(spark, folder).dim_product_variants


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact."""
    return models_for(spark, folder).fct_orders


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact."""
    return models_for(spark, folder).fct_order_items


def fct_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fact."""
    return models_for(spark, folder).fct_payments


def fct_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment fact."""
    return models_for(spark, folder).fct_shipments


# Marts -----------------------------------------------------------------------
def order_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: line count, line revenue and mean unit price."""
    return models_for(spark, folder).order_item_totals


def payments_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per order and payment status: summed amount."""
    return models_for(spark, folder).payments_by_status


def paid_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: sum of payments with status exactly ``paid``."""
    return models_for(spark, folder).paid_totals


def mart_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Sales mart."""
    return models_for(spark, folder).mart_orders


def mart_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Finance mart: revenue, payments, orders, customers and items per day."""
    return models_for(spark, folder).mart_daily_revenue


def approx_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Finance mart with sketched distinct counts, for very large order volumes."""
    m = models_for(spark, folder)
    return marts.approx_daily_revenue(m.fct_orders, m.order_item_totals, m.paid_totals)


def mart_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Customer mart."""
    return models_for(spark, folder).mart_customer_metrics


def mart_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Product mart."""
    return models_for(spark, folder).mart_product_performance


def mart_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Logistics mart."""
    return models_for(spark, folder).mart_shipments


# Quarantine ------------------------------------------------------------------
def _bronze_ledger_rows(spark: SparkSession, folder: str, table: str, lake, batch_id: str) -> DataFrame:
    """Tag one raw table, append the rows to its ledger, and read this batch back."""
    ledger = LEDGER_OF[table]
    schema = LEDGER_SCHEMAS[ledger]
    rows = quarantine.BRONZE_QUARANTINE[table](read_raw(spark, folder, table), AS_OF, batch_id)
    lake.append_ledger(rows, ledger, batch_id)
    return lake.read_ledger(ledger, schema, batch_id)


def _bronze_job(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        ensure_utc(spark)
        lake = Lake.default(spark)
        return _bronze_ledger_rows(spark, folder, table, lake, quarantine.new_scan_batch_id())

    job.__name__ = f"quarantine_bronze_{table.removesuffix('_raw')}"
    job.__doc__ = f"Tag {table} against its bronze rules and append the rows to its quarantine ledger."
    return job


quarantine_bronze_customers = _bronze_job("customers_raw")
quarantine_bronze_orders = _bronze_job("orders_raw")
quarantine_bronze_order_items = _bronze_job("order_items_raw")
quarantine_bronze_payments = _bronze_job("payments_raw")
quarantine_bronze_products = _bronze_job("products_raw")
quarantine_bronze_product_variants = _bronze_job("product_variants_raw")
quarantine_bronze_shipments = _bronze_job("shipments_raw")


def quarantine_bronze_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run all seven bronze rule sets as one scan batch; rows appended per table and reason."""
    ensure_utc(spark)
    lake = Lake.default(spark)
    batch_id = quarantine.new_scan_batch_id()
    counts = []
    for table in RAW_TABLES:
        rows = _bronze_ledger_rows(spark, folder, table, lake, batch_id)
        counts.append(
            rows.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "quarantine_reason", "rows")
        )
    return reduce(DataFrame.unionByName, counts)


def _copy_job(name: str, layer_of_input: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        m = models_for(spark, folder)
        if layer_of_input == "staging":
            source, rule = quarantine.STAGING_QUARANTINE[name]
            copy = rule(getattr(m, source))
        else:
            source, rule = quarantine.WAREHOUSE_QUARANTINE[name]
            copy = rule(getattr(m, source), m.as_of)
        return Lake.default(spark).replace(copy, "quarantine", name)

    job.__name__ = name
    job.__doc__ = f"Replace the {layer_of_input} quarantine copy {name} and return it."
    return job


quarantine_stg_customers = _copy_job("quarantine_stg_customers", "staging")
quarantine_stg_orders = _copy_job("quarantine_stg_orders", "staging")
quarantine_stg_order_items = _copy_job("quarantine_stg_order_items", "staging")
quarantine_stg_payments = _copy_job("quarantine_stg_payments", "staging")
quarantine_stg_products = _copy_job("quarantine_stg_products", "staging")
quarantine_stg_product_variants = _copy_job("quarantine_stg_product_variants", "staging")
quarantine_stg_shipments = _copy_job("quarantine_stg_shipments", "staging")
quarantine_dim_customers = _copy_job("quarantine_dim_customers", "warehouse")
quarantine_dim_products = _copy_job("quarantine_dim_products", "warehouse")
quarantine_dim_product_variants = _copy_job("quarantine_dim_product_variants", "warehouse")
quarantine_fct_orders = _copy_job("quarantine_fct_orders", "warehouse")
quarantine_fct_order_items = _copy_job("quarantine_fct_order_items", "warehouse")
quarantine_fct_payments = _copy_job("quarantine_fct_payments", "warehouse")
quarantine_fct_shipments = _copy_job("quarantine_fct_shipments", "warehouse")


def _flagged_lines(m: Models) -> DataFrame:
    return quarantine.flag_fact_integrity(m.fct_order_items, m.fct_orders, m.dim_customers, m.dim_products)


def quarantine_fact_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Flag order-line facts with unknown customer or product or negative amounts.

    The flagged lines are appended to the order-items ledger as layer ``core``
    under a fresh scan batch id; the rows of this batch are returned.
    """
    m = models_for(spark, folder)
    lake = Lake.default(spark)
    batch_id = quarantine.new_scan_batch_id()
    rows = quarantine.quarantine_fact_integrity(_flagged_lines(m), m.as_of, batch_id)
    schema = LEDGER_SCHEMAS["order_items_qt"]
    lake.append_ledger(rows, "order_items_qt", batch_id)
    return lake.read_ledger("order_items_qt", schema, batch_id)


def purge_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines that match a flagged line from the stored order-line fact.

    The fact is written once; the purge then writes only the keys of the removed lines,
    and one commit publishes both, so no reader sees the unpurged fact.
    """
    m = models_for(spark, folder)
    store, name = Lake.default(spark).tables("warehouse"), "fct_order_items_purged"
    written, _ = store.write(m.fct_order_items, name)
    flagged = quarantine.flag_fact_integrity(store.open(written), m.fct_orders, m.dim_customers, m.dim_products)
    removal = store.write_removal(quarantine.purge_keys(flagged), name)
    return store.read(name, store.publish(lambda last: last.with_table(name, [Part(written)]).removing(name, removal)))


# Checks, tests, alerts and KPIs ---------------------------------------------
def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the check-definition table ``dq_checks`` against the raw tables."""
    ensure_utc(spark)
    definitions = checks.checks_from_table(read_raw(spark, folder, "dq_checks").collect())
    raw = {name: read_raw(spark, folder, name) for name in RAW_TABLES}
    return checks.run_checks(spark, raw, definitions, AS_OF)


def check_history_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The checks of ``dq_checks`` as hourly scans of the growing raw tables would have found them."""
    definitions = checks.checks_from_table(read_raw(spark, folder, "dq_checks").collect())
    return partial_checks.check_history(spark, _raw_tables(spark, folder), definitions)


def checks_staging_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The staging suite after two runs, of which the second reads only rows landed since mid-February."""
    raw, store = _raw_tables(spark, folder), Lake.default(spark).tables(_fresh_table("check_runs"))
    earlier = {name: df.filter(F.col("_ingested_at") < lit_instant(FIRST_SNAPSHOT)) for name, df in raw.items()}
    check_runs.run_on_new_rows(store, earlier, staging.build_staging, suites.staging_suite(), FIRST_SNAPSHOT)
    return check_runs.run_on_new_rows(store, raw, staging.build_staging, suites.staging_suite(), AS_OF)


def _suite_job(tables_of: str, suite, models=models_for):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        m = models(spark, folder)
        tables = {"staging": m.staging_tables, "warehouse": m.warehouse_tables, "marts": m.mart_tables}
        return checks.suite_results(checks.run_checks(spark, tables[tables_of](), suite(), m.as_of))
    return job


checks_staging = _suite_job("staging", suites.staging_suite)
checks_warehouse = _suite_job("warehouse", suites.warehouse_suite, written_models)
checks_stg_customers = _suite_job("staging", suites.stg_customers_suite)
checks_stg_orders = _suite_job("staging", suites.stg_orders_suite)
checks_stg_order_items = _suite_job("staging", suites.stg_order_items_suite)
checks_stg_payments = _suite_job("staging", suites.stg_payments_suite)
checks_stg_products = _suite_job("staging", suites.stg_products_suite)
checks_stg_product_variants = _suite_job("staging", suites.stg_product_variants_suite)
checks_stg_shipments = _suite_job("staging", suites.stg_shipments_suite)
checks_mart_orders = _suite_job("marts", suites.mart_orders_suite)
checks_mart_daily_revenue = _suite_job("marts", suites.mart_daily_revenue_suite)
checks_mart_customer_metrics = _suite_job("marts", suites.mart_customer_metrics_suite)
checks_mart_product_performance = _suite_job("marts", suites.mart_product_performance_suite)
checks_mart_shipments = _suite_job("marts", suites.mart_shipments_suite)
for _name, _job in list(globals().items()):
    if _name.startswith("checks_") and callable(_job) and _job.__name__ == "job":
        _job.__name__ = _name
        _job.__doc__ = f"Evaluate the {_name.removeprefix('checks_').replace('_', ' ')} check suite."


def column_tests_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL and accepted-value tests on the seven staging tables."""
    m = models_for(spark, folder)
    return checks.run_column_tests(m.staging_tables(), suites.staging_column_tests())


def column_tests_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL tests on the five marts and one row per day in daily revenue.

    Only daily revenue is read twice, so no other mart is written.
    """
    m = written_models(spark, folder, "order_item_totals", "mart_daily_revenue", for_marts=True)
    return checks.run_column_tests(m.mart_tables(), suites.mart_column_tests())


def column_tests_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL, uniqueness and relationship tests on dimensions, facts and the product history.

    Every table is written once and tested from there, so no fact is joined twice.
    """
    m = models_for(spark, folder)
    lake = Lake.default(spark)
    built = {"dim_dates": dimensions.dim_dates(spark), **m.warehouse_tables(),
             "products_snapshot": snapshot_products_scd2(spark, folder)}
    tables = {name: lake.stage(df, name)[0] for name, df in built.items()}
    return checks.run_column_tests(tables, suites.warehouse_column_tests()) \
        .unionByName(checks.run_relationship_tests(tables, suites.WAREHOUSE_RELATIONSHIPS))


def layer_results(spark: SparkSession, m: Models, with_mart_tests: bool) -> DataFrame:
    """Suite results of all three layers (optionally with the mart column tests, which share a pass with the checks)."""
    mart_tests = [checks.as_check(test, "marts") for test in suites.mart_column_tests()] if with_mart_tests else []
    parts = [
        checks.run_checks(spark, m.staging_tables(), suites.staging_suite(), m.as_of),
        checks.run_checks(spark, m.warehouse_tables(), suites.warehouse_suite(), m.as_of),
        checks.run_checks(spark, m.mart_tables(), suites.marts_suite() + mart_tests, m.as_of),
    ]
    return reduce(DataFrame.unionByName, [checks.suite_results(p) for p in parts])


def failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows for every layer whose checks or mart tests did not all pass.

    Only daily revenue is read twice, so no other mart is written.
    """
    m = written_models(spark, folder, "order_item_totals", "mart_daily_revenue")
    return kpis.failure_alerts(layer_results(spark, m, with_mart_tests=True))


def kpi_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of checks passed per layer and overall; every mart is read once, so none is written."""
    m = written_models(spark, folder, "order_item_totals")
    return kpis.kpi_pass_rate(layer_results(spark, m, with_mart_tests=False))


EVENT_TIMES = {
    "customers_raw": "created_at",
    "products_raw": "created_at",
    "orders_raw": "order_ts",
    "order_items_raw": "created_at",
    "payments_raw": "paid_ts",
    "shipments_raw": "shipped_ts",
}

REQUIRED_COLUMNS = {
    "stg_customers": ["customer_id", "email"],
    "stg_products": ["product_id", "title"],
    "stg_product_variants": ["variant_id", "product_id"],
    "stg_orders": ["order_id", "customer_id"],
    "stg_order_items": ["order_item_id", "order_id", "product_id"],
    "stg_payments": ["payment_id", "order_id"],
    "stg_shipments": ["shipment_id", "order_id"],
}

STAGED_KEYS = {
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_product_variants": "variant_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_payments": "payment_id",
    "stg_shipments": "shipment_id",
}


def kpi_freshness_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours since the newest business event of each raw table, against 24 hours."""
    ensure_utc(spark)
    raw = {name: read_raw(spark, folder, name) for name in EVENT_TIMES}
    return kpis.kpi_freshness_lag(raw, EVENT_TIMES, AS_OF)


def kpi_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of required staged cells that are filled."""
    m = models_for(spark, folder)
    return kpis.kpi_completeness(m.staging_tables(), REQUIRED_COLUMNS)


def kpi_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per natural key of each staged table."""
    m = models_for(spark, folder)
    return kpis.kpi_uniqueness(m.staging_tables(), STAGED_KEYS)


def kpi_rule_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders whose paid total matches their line revenue within 1%."""
    m = models_for(spark, folder)
    return kpis.kpi_rule_consistency(m.fct_orders, m.order_item_totals, m.paid_totals, 0.01)


def kpi_schema_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stored raw tables whose columns and types match the declared schemas."""
    ensure_utc(spark)
    actual = {name: stored_schema(spark, folder, name) for name in RAW_TABLES}
    return kpis.kpi_schema_compliance(spark, actual, BRONZE_SCHEMAS)


# Profiles of the raw tables --------------------------------------------------
CODED_COLUMNS = {(t, c): vals for t, c, vals in profiling.CODED_COLUMNS_SQL}

RELATIONS = profiling.RELATIONS_SQL


def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}


def column_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every business column of the raw tables."""
    return profiling.column_metrics(_raw_tables(spark, folder), AS_OF)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated natural id of the raw tables, with occurrences and versions."""
    return profiling.duplicate_keys(_raw_tables(spark, folder), RAW_IDS)


def invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of coded raw columns outside their allowed lists, with counts."""
    return profiling.invalid_values(_raw_tables(spark, folder), CODED_COLUMNS)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign keys of the raw tables that point at no parent row."""
    return profiling.orphan_keys(_raw_tables(spark, folder), RELATIONS)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based profile of the raw tables for very large inputs."""
    return profiling.approx_column_profile(_raw_tables(spark, folder))


# Gated layer refreshes -------------------------------------------------------
# These entry points return the layer summary instead of raising, so that a
# caller can inspect a failed gate; a scheduler task calls the functions of
# ``kedai.plans.refresh`` directly and lets ``GateFailed`` fail the task.
def staging_refresh_with_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging, test and check it; quarantine and alert when the gate fails."""
    m = models_for(spark, folder)
    run = refresh.refresh_staging(Lake.default(spark), m.raw, m.as_of, raise_on_failure=False)
    return run.summary(spark)


def warehouse_refresh_with_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild dimensions and facts, check them; quarantine and alert when the gate fails."""
    m = models_for(spark, folder)
    run = refresh.refresh_warehouse(Lake.default(spark), m.staging_tables(), m.as_of, raise_on_failure=False)
    return run.summary(spark)


def marts_refresh_with_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five marts, check and test them; alert when the gate fails."""
    m = written_models(spark, folder, for_marts=True)
    run = refresh.refresh_marts(Lake.default(spark), m.warehouse_tables(), m.as_of, raise_on_failure=False)
    return run.summary(spark)


def layered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Staging, warehouse and marts in order, stopping at the first failed gate."""
    m = models_for(spark, folder)
    return refresh.refresh_layers(Lake.default(spark), m.raw, m.as_of, raise_on_failure=False)


# Type-2 history ----------------------------------------------------------------
FIRST_SNAPSHOT = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def _fresh_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def snapshot_customers_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Two snapshot runs of customer history into a new table: mid-February, then the as-of time.

    The first run sees only rows landed before its run time.
    """
    ensure_utc(spark)
    raw = read_raw(spark, folder, "customers_raw")
    store, table = Lake.default(spark).tables("snapshots"), _fresh_table("customers_history")
    early = staging.stg_customers(raw.filter(F.col("_ingested_at") < lit_instant(FIRST_SNAPSHOT)))
    history_runs.snapshot_run(store, table, early, FIRST_SNAPSHOT, "customer_id", history.CUSTOMER_TRACKED,
                              ["created_at"])
    return history_runs.snapshot_run(store, table, staging.stg_customers(raw), AS_OF, "customer_id",
                                     history.CUSTOMER_TRACKED, ["created_at"])


def snapshot_products_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Two snapshot runs of catalogue history into a new table: mid-February, then the as-of time."""
    ensure_utc(spark)
    raw = read_raw(spark, folder, "products_raw")
    store, table = Lake.default(spark).tables("snapshots"), _fresh_table("products_history")
    early = staging.stg_products(raw.filter(F.col("_ingested_at") < lit_instant(FIRST_SNAPSHOT)))
    history_runs.snapshot_run(store, table, early, FIRST_SNAPSHOT, "product_id", history.PRODUCT_TRACKED,
                              ["created_at"])
    return history_runs.snapshot_run(store, table, staging.stg_products(raw), AS_OF, "product_id",
                                     history.PRODUCT_TRACKED, ["created_at"])


def replay_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history rebuilt by applying every landing batch in landing order."""
    ensure_utc(spark)
    raw = read_raw(spark, folder, "customers_raw")
    staged = staging.stg_customers(raw, keep=("_batch_id", "_ingested_at"))
    store, table = Lake.default(spark).tables("snapshots"), _fresh_table("customers_replay")
    return history_runs.replay_run(store, table, staged, "customer_id", history.CUSTOMER_TRACKED, ["created_at"])


# Landing and connectors --------------------------------------------------------
BATCH_SOURCE = "storefront_db"


def delivery_id(tables: dict[str, DataFrame]) -> str:
    """An id for the rows of a delivery, whatever their order or files: row counts and summed row hashes."""
    digests = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
               for _, df in sorted(tables.items())]
    return str(uuid.uuid5(uuid.NAMESPACE_OID, repr([tuple(map(str, row)) for row in digests])))


def load_bronze_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Land the seven raw tables' business columns as one bronze batch, all or nothing.

    The batch id is derived from the delivered rows: running the job again on
    the same delivery finds the batch committed and adds nothing, while new
    rows in the same folder are a new batch.
    """
    ensure_utc(spark)
    bronze = Bronze(Lake.default(spark, "landing"))
    bronze.create_tables()
    tables = {name: read_raw(spark, folder, name) for name in RAW_TABLES}
    batch_id = delivery_id(tables)
    return bronze.load_batch(tables, batch_id, BATCH_SOURCE, AS_OF)


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"

MART_RANGE_COLUMNS = {
    "mart_orders": "order_id",
    "mart_daily_revenue": "total_orders",
    "mart_customer_metrics": "total_orders",
    "mart_product_performance": "total_orders",
    "mart_shipments": "shipment_id",
}


def export_marts_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                      driver: str | None = DERBY_DRIVER) -> DataFrame:
    """Publish the five marts to a relational database and read each back in parallel ranges.

    Without ``url`` the target is an in-memory Derby database embedded in
    this Spark process, which needs no server. Each mart is first staged as
    Parquet in the shared checkpoint folder (its row count observed during
    that write), so the database load reads finished files instead of
    recomputing the mart's joins, and a failed load can be retried from them.
    Returns per mart the rows written and the rows read back.
    """
    m = models_for(spark, folder)
    lake = Lake.default(spark)
    url = url or f"jdbc:derby:memory:kedai_{uuid.uuid4().hex};create=true"
    out = []
    for name, df in m.mart_tables().items():
        staged, rows = lake.stage(df, f"export-{name}")
        jdbc.write_table(staged, url, name.upper(), driver=driver)
        back = jdbc.read_table(spark, url, name.upper(), driver=driver, partition_column=MART_RANGE_COLUMNS[name])
        out.append((name, rows, back.count()))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint")


def seed_bronze_synthetic(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Generate as many random rows per table as the landed raw tables hold and land them as one batch.

    Sizes follow the given tables, so the job's work grows with them; the
    rows themselves are drawn from the seeding value ranges on the executors.
    """
    ensure_utc(spark)
    sizes = {name: read_raw(spark, folder, name).count() for name in RAW_TABLES}
    tables = synthetic.generate_all(spark, sizes, seed)
    bronze = Bronze(Lake.default(spark, "seeded"))
    bronze.create_tables()
    batch_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"seed|{folder}|{seed}"))
    return bronze.load_batch(tables, batch_id, "synthetic_seed", AS_OF)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay per raw table and source (counts, late rows, mean, median, 95th percentile, maximum)."""
    return profiling.late_arrival_profile(_raw_tables(spark, folder), EVENT_TIMES)


def replay_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue history rebuilt by applying every landing batch of products in landing order."""
    ensure_utc(spark)
    raw = read_raw(spark, folder, "products_raw")
    staged = staging.stg_products(raw, keep=("_batch_id", "_ingested_at"))
    store, table = Lake.default(spark).tables("snapshots"), _fresh_table("products_replay")
    return history_runs.replay_run(store, table, staged, "product_id", history.PRODUCT_TRACKED, ["created_at"])


def orphan_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: order lines, payments and shipments whose order had not landed yet, or never did."""
    raw = _raw_tables(spark, folder)
    children = {t: raw[t] for t in ("order_items_raw", "payments_raw", "shipments_raw")}
    return profiling.orphan_share_by_day(raw["orders_raw"], children)


def customer_history_with_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history from every landing batch, where a closed account ends the open version."""
    ensure_utc(spark)
    staged = staging.stg_customers(read_raw(spark, folder, "customers_raw"), keep=("_batch_id", "_ingested_at", "_op"))
    store, table = Lake.default(spark).tables("snapshots"), _fresh_table("customers_closures")
    versions = history_runs.replay_run(store, table, history.profiles_and_closures(staged), "customer_id",
                                       [*history.CUSTOMER_TRACKED, "_closed"], ["created_at"])
    return versions.filter("NOT _closed").select(
        "customer_id", *history.CUSTOMER_TRACKED, "created_at", *history.VERSION_COLUMNS)


# Late arrivals in the warehouse -------------------------------------------------
def _landed_models(spark: SparkSession, folder: str, condition) -> Models:
    return Models(spark, {name: df.filter(condition) for name, df in _raw_tables(spark, folder).items()}, AS_OF)


def _updated_since_mid_february(spark: SparkSession, folder: str, with_marts: bool) -> DataFrame:
    """A new set of stored tables, built as of mid-February and then brought up to date."""
    lake, raw = Lake.default(spark), _raw_tables(spark, folder)
    store = lake.tables(_fresh_table("warehouse"))
    earlier = {name: df.filter(F.col("_ingested_at") < lit_instant(FIRST_SNAPSHOT)) for name, df in raw.items()}
    incremental.apply_landed(lake, store, earlier, with_marts=with_marts)
    return incremental.apply_landed(lake, store, raw, with_marts=with_marts)


def incremental_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Dimensions and facts as of mid-February, brought up to date from the rows landed since."""
    return _updated_since_mid_february(spark, folder, with_marts=False)


def incremental_marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The five marts as of mid-February, brought up to date from the rows landed since."""
    return _updated_since_mid_february(spark, folder, with_marts=True).filter(F.col("table_name").startswith("mart_"))


def quarantine_release(spark: SparkSession, folder: str) -> DataFrame:
    """Facts quarantined in mid-February, judged again with all rows landed since.

    The first run's copies are stored, and those released are then removed from them by key.
    """
    lake = Lake.default(spark)
    earlier = _landed_models(spark, folder, F.col("_ingested_at") < lit_instant(FIRST_SNAPSHOT))
    now = models_for(spark, folder)
    parts = []
    for fact, key, _, _ in incremental.FACTS:
        rule = quarantine.WAREHOUSE_QUARANTINE[f"quarantine_{fact}"][1]
        table = _fresh_table(f"{fact}_held")
        copies = lake.replace(rule(getattr(earlier, fact), AS_OF), "quarantine", table)
        failing = rule(getattr(now, fact), AS_OF).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("rows"))
        judged, _ = lake.stage(
            copies.select(F.col(key).alias("fact_key")).distinct()
            .join(failing, F.col("fact_key") == F.col("_key"), "left")
            .select(F.lit(fact).alias("table_name"), "fact_key", F.coalesce("rows", F.lit(0)).alias("held_rows"),
                    F.when(F.col("rows").isNull(), "released").otherwise("held").alias("outcome")), f"{fact}-judged")
        released = lake.tables("quarantine").write_removal(
            judged.filter("outcome = 'released'").select(F.col("fact_key").alias(key)), table)
        lake.tables("quarantine").publish(partial(Commit.removing, name=table, removal=released))
        parts.append(judged)
    return reduce(DataFrame.unionByName, parts)


# Reports -------------------------------------------------------------------------
def refund_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Refunded and failed amounts against paid amounts, per day and payment method."""
    return reports.refund_exposure(models_for(spark, folder).stg_payments)


def unshipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders that wait for more than five days without a parcel having left."""
    m = models_for(spark, folder)
    return reports.unshipped_orders(m.stg_orders, m.stg_shipments, m.as_of)


def _staged(raw_name: str) -> str:
    return f"stg_{raw_name.removesuffix('_raw')}"


STAGED_RELATIONS = [(_staged(child), column, _staged(parent), key) for child, column, parent, key in RELATIONS]


def relationship_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every foreign key value in staging and marts that points at no parent, with the rows it affects."""
    m = written_models(spark, folder, for_marts=True)
    return reports.orphan_values({**m.staging_tables(), **m.mart_tables()},
                                 [*STAGED_RELATIONS, ("mart_shipments", "order_id", "mart_orders", "order_id")])


def kpi_completeness_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of cells that are filled where the warehouse suite allows no missing value."""
    required: dict[str, list[str]] = {}
    for check in suites.warehouse_suite():
        if check.metric == "missing_count":
            required.setdefault(check.table_name, []).append(check.column_name)
    return kpis.kpi_completeness(models_for(spark, folder).warehouse_tables(), required)


LAYER_TIMES = {
    "stg_customers": "created_at", "stg_products": "created_at", "stg_order_items": "created_at",
    "stg_orders": "order_at", "stg_payments": "paid_at", "stg_shipments": "shipped_at",
    "mart_orders": "order_date", "mart_daily_revenue": "order_date", "mart_product_performance": "order_date",
    "mart_customer_metrics": "last_order_date", "mart_shipments": "delivered_date",
}


def kpi_freshness_staging_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours since the newest business event of each staging table and mart, against 24 hours."""
    m = written_models(spark, folder, for_marts=True)
    timed = lambda tables: {name: df for name, df in tables.items() if name in LAYER_TIMES}
    return kpis.kpi_layer_freshness({"staging": timed(m.staging_tables()), "marts": timed(m.mart_tables())},
                                    LAYER_TIMES, m.as_of)


def quality_trend_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed, failing and returning per staging table and landing day."""
    raw = _raw_tables(spark, folder)
    parts = []
    for name, (source, rule) in quarantine.STAGING_QUARANTINE.items():
        raw_name, model = staging.STAGING_MODELS[source]
        staged = model(raw[raw_name], AS_OF, keep=("_ingested_at",))
        parts.append(reports.quality_by_day(staged, rule(staged), STAGED_KEYS[source], source))
    return reduce(DataFrame.unionByName, parts)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order day from headers, lines, payments and the finance mart; rows landed twice count once."""
    m = models_for(spark, folder)
    once = Models(spark, {name: df.distinct() for name, df in m.raw.items()}, m.as_of)
    return reports.revenue_reconciliation(once.stg_orders, once.stg_order_items, once.stg_payments,
                                          m.mart_daily_revenue)


def sales_by_market_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per country and category, booked to the country that the customer had then."""
    m = models_for(spark, folder)
    once = Models(spark, {name: df.distinct() for name, df in m.raw.items()}, m.as_of)
    return reports.sales_by_market_month(once.stg_order_items, once.stg_orders, replay_customer_history(spark, folder),
                                         snapshot_products_scd2(spark, folder))
