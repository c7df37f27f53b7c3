"""Bringing the stored warehouse and marts up to date from newly landed rows.

A fact row depends on its own staged row and on the parents that the row's ids
match. So only facts change whose row is new or whose parent ids occur among the
new parent rows. Those facts are taken out by surrogate key and built again with
all parents; every other stored row is kept as it is, in the file it is in.

The changed facts name the orders that they belong to, and these the orders, days,
customers, products and parcels whose mart rows are built again.

Dimensions, facts, marts and the landing batches applied are one commit. So applying a
delivery twice changes nothing, and marts never run ahead of their facts.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions import surrogate_key
from kedai.operators import facts, marts
from kedai.plans.lake import Lake
from kedai.plans.models import Models
from kedai.plans.refresh import build_marts
from kedai.plans.table_sets import Commit, TableSet
from kedai.session import AS_OF

DIMENSIONS = {"dim_customers": "customers_raw", "dim_products": "products_raw", "dim_product_variants": "product_variants_raw"}
# Fact, its surrogate key, its staging table and the columns that the key hashes.
FACTS = (
    ("fct_orders", "order_key", "stg_orders", ("order_id",)),
    ("fct_order_items", "order_item_key", "stg_order_items", ("order_item_id", "product_id", "variant_id")),
    ("fct_payments", "payment_key", "stg_payments", ("payment_id", "order_id")),
    ("fct_shipments", "shipment_key", "stg_shipments", ("shipment_id", "order_id")),
)
MART_KEYS = {"mart_orders": "order_id", "mart_daily_revenue": "order_date", "mart_customer_metrics": "customer_sk",
             "mart_product_performance": "product_key", "mart_shipments": "shipment_key"}
SUMMARY = "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"


def _ids(table: DataFrame, column: str | Column) -> DataFrame:
    return table.select((F.col(column) if isinstance(column, str) else column).alias("_id"))


def _having(table: DataFrame, column: str | Column, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among ``ids``; null is no id."""
    value = F.col(column) if isinstance(column, str) else column
    return table.join(ids.filter("_id IS NOT NULL"), value == F.col("_id"), "left_semi")


def _having_or_null(table: DataFrame, column: str | Column, ids: DataFrame) -> DataFrame:
    """As ``_having``, with null as a value of its own."""
    value = F.col(column) if isinstance(column, str) else column
    return table.join(ids, value.eqNullSafe(F.col("_id")), "left_semi")


def _union(*tables: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def changed_keys(landed: Models, everything: Models) -> dict[str, DataFrame]:
    """Per fact, the surrogate keys of the rows that the newly landed rows add or touch."""
    orders, customers = _ids(landed.stg_orders, "order_id"), _ids(landed.stg_customers, "customer_id")
    of_customers = _having(everything.stg_orders, "customer_id", customers)
    touched = {
        "fct_orders": [of_customers],
        "fct_order_items": [
            _having(everything.stg_order_items, "order_id", orders),
            _having(everything.stg_order_items, "product_id", _ids(landed.stg_products, "product_id")),
            _having(everything.stg_order_items, "variant_id", _ids(landed.stg_product_variants, "variant_id"))],
        "fct_payments": [_having(everything.stg_payments, "order_id", orders.union(_ids(of_customers, "order_id")))],
        "fct_shipments": [_having(everything.stg_shipments, "order_id", orders)],
    }
    return {fact: _union(*[rows.select(surrogate_key(*hashed).alias(key))
                           for rows in (getattr(landed, staged), *touched[fact])]).distinct()
            for fact, key, staged, hashed in FACTS}


def rebuild_facts(keys: Mapping[str, DataFrame], everything: Models) -> dict[str, DataFrame]:
    """The facts with the given keys, built from all rows landed so far."""
    rows = {}
    for fact, key, staged, hashed in FACTS:
        rows[staged] = _having(getattr(everything, staged), surrogate_key(*hashed), _ids(keys[fact], key))
    m = everything
    return {
        "fct_orders": facts.fct_orders(rows["stg_orders"], m.dim_customers),
        "fct_order_items": facts.fct_order_items(rows["stg_order_items"], m.stg_orders, m.dim_products,
                                                 m.dim_product_variants, m.stg_order_items),
        "fct_payments": facts.fct_payments(rows["stg_payments"], m.stg_orders, m.dim_customers),
        "fct_shipments": facts.fct_shipments(rows["stg_shipments"], m.stg_orders),
    }


def count_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows found only in ``after`` and only in ``before``; copies count by their difference."""
    side = lambda df, n: df.select("*", F.lit(n).alias("_side"))
    changes = side(after, 1).unionByName(side(before, -1)).groupBy(*before.columns).agg(F.sum("_side").alias("_n"))
    row = changes.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def together(make: Callable[[str], DataFrame], names: Iterable[str]) -> dict[str, DataFrame]:
    """``make`` for tables that don't depend on each other; their jobs share the cluster."""
    names = list(names)
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(names, pool.map(make, names)))


class Update:
    """One update of a table set: rows replaced by key, nothing visible before ``publish``."""

    def __init__(self, lake: Lake, store: TableSet):
        self.lake, self.store = lake, store
        self.before = self.after = store.last()
        self.summary: list[tuple[str, int, int, int, int]] = []
        self._one_change_at_a_time = threading.Lock()

    def read(self, name: str) -> DataFrame:
        """A table as it will be after the update."""
        return self.store.read(name, self.after)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table, which may be new; returns them."""
        held = self.store.read(name, self.before).count() if name in self.before.tables else 0
        folder, added = self.store.write(rows, name)
        with self._one_change_at_a_time:
            self.after = self.after.adding(name, folder)
            self.summary.append((name, held, held + added, added, 0))
        return self.store.open(folder)

    def replace(self, name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace all rows with the given keys; returns those taken out and those put in."""
        removal = self.store.write_removal(keys, name)
        column, = removal.columns
        stored = self.store.read(name, self.before)
        old, taken = self.lake.stage(_having_or_null(stored, column, _ids(self.store.open(removal.folder), column)), name)
        folder, put = self.store.write(rows, name)
        held, changes = stored.count(), count_changes(old, self.store.open(folder))
        with self._one_change_at_a_time:
            self.after = self.after.removing(name, removal).adding(name, folder)
            self.summary.append((name, held, held - taken + put, *changes))
        return old.unionByName(self.store.open(folder))

    def publish(self) -> None:
        after = self.after
        self.store.publish(lambda last: after, self.before, {*self.before.tables, *after.tables})


def not_applied(raw: Mapping[str, DataFrame], commit: Commit) -> tuple[dict[str, DataFrame], dict[str, dict[str, int]]]:
    """The rows that landed since ``commit``, and per raw table the batches they came with.

    A batch is remembered with its latest landing time in microseconds, so that rows
    which arrive later under the same batch id count as new.
    """
    rows, batches = {}, {}
    for name, table in raw.items():
        time = F.unix_micros("_ingested_at")
        # Batches are hourly loads: their number grows with time, not with the data.
        latest = {r["_batch_id"]: r["latest"] for r in table.groupBy("_batch_id").agg(F.max(time).alias("latest")).collect()}
        known = commit.applied.get(name, {})
        batches[name] = {batch: at for batch, at in latest.items() if at > known.get(batch, at - 1)}
        since = table.sparkSession.createDataFrame(
            [(batch, known.get(batch)) for batch in batches[name]], "_new_batch string, _since bigint")
        rows[name] = table.join(since, (F.col("_batch_id") == F.col("_new_batch"))
                                & (F.col("_since").isNull() | (time > F.col("_since"))), "left_semi")
    return rows, batches


def _update_warehouse(update: Update, landed: Models, everything: Models) -> dict[str, DataFrame]:
    """Apply new rows to dimensions and facts; returns the rows that each of them lost or gained."""
    first = not update.before.tables
    changed = together(lambda name: update.add(name, getattr(landed, name)), DIMENSIONS)
    everything = Models(everything.spark, everything.raw, everything.as_of, {name: update.read(name) for name in DIMENSIONS})
    if first:
        return changed | together(lambda fact: update.add(fact, getattr(everything, fact)), [fact for fact, *_ in FACTS])
    found = changed_keys(landed, everything)
    keys = together(lambda fact: update.lake.stage(found[fact], f"{fact}-changed")[0], found)
    rebuilt = rebuild_facts(keys, everything)
    return changed | together(lambda fact: update.replace(fact, keys[fact], rebuilt[fact]), rebuilt)


def _update_marts(update: Update, changed: Mapping[str, DataFrame], as_of: dt.datetime) -> None:
    """Build the mart rows again that depend on changed dimension or fact rows."""
    tables = {name: update.read(name) for name in (*DIMENSIONS, *[fact for fact, *_ in FACTS])}
    if "mart_orders" not in update.before.tables:
        built = build_marts(tables, as_of)
        together(lambda name: update.add(name, built[name]), built)
        return
    day = F.to_date("order_date")
    orders, items, payments, shipments = (tables[fact] for fact, *_ in FACTS)
    touched = update.lake.stage(_union(_ids(changed["fct_orders"], "order_id"), _ids(changed["fct_order_items"], "order_key"),
                                       _ids(changed["fct_payments"], "order_id")).distinct(), "orders-touched")[0]
    # Orders that changed, as they were and as they are.
    moved = update.lake.stage(_union(_having_or_null(orders, "order_id", touched), changed["fct_orders"]), "orders-moved")[0]
    keys = {
        "mart_orders": touched,
        "mart_daily_revenue": _ids(moved, day),
        "mart_customer_metrics": _union(_ids(moved, "customer_key"), _ids(changed["dim_customers"], "customer_sk")),
        "mart_product_performance": _union(_ids(_having(items, "order_key", touched), "product_key"),
                                           _ids(changed["fct_order_items"], "product_key")),
        "mart_shipments": _union(_ids(_having(shipments, "order_id", touched), "shipment_key"),
                                 _ids(changed["fct_shipments"], "shipment_key")),
    }
    found = keys
    keys = together(lambda name: update.lake.stage(found[name].distinct(), f"{name}-changed")[0], found)

    def with_children(of: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Orders with the totals of their lines and their payments."""
        ids = _ids(of, "order_id").distinct()
        return of, marts.order_item_totals(_having(items, "order_key", ids)), _having(payments, "order_id", ids)

    def rebuilt(name: str) -> DataFrame:
        ids, customers = keys[name], tables["dim_customers"]
        if name == "mart_orders":
            of, totals, paid = with_children(_having_or_null(orders, "order_id", ids))
            return marts.mart_orders(of, totals, marts.payments_by_status(paid), customers)
        if name == "mart_daily_revenue":
            of, totals, paid = with_children(_having_or_null(orders, day, ids))
            return marts.mart_daily_revenue(of, totals, marts.paid_totals(paid))
        if name == "mart_customer_metrics":
            of, totals, _ = with_children(_having(orders, "customer_key", ids))
            return marts.mart_customer_metrics(_having(customers, "customer_sk", ids), of, totals, as_of)
        if name == "mart_product_performance":
            lines = _having_or_null(items, "product_key", ids)
            return marts.mart_product_performance(lines, _having(orders, "order_id", _ids(lines, "order_key")),
                                                  tables["dim_products"], tables["dim_product_variants"])
        parcels = _having(shipments, "shipment_key", ids)
        return marts.mart_shipments(parcels, _having(orders, "order_id", _ids(parcels, "order_id")), customers)

    together(lambda name: update.replace(name, keys[name].withColumnRenamed("_id", MART_KEYS[name]), rebuilt(name)), MART_KEYS)


def apply_landed(lake: Lake, store: TableSet, raw: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF,
                 with_marts: bool = True) -> DataFrame:
    """Bring the tables in ``store`` up to date with all rows of ``raw``, reading changed keys only.

    The first call builds everything. Returns one row per table with its row counts
    before and after and the rows added and removed. Marts hold days since the last
    order as of ``as_of``; to move that time for customers without new rows, rebuild the mart.
    A ``store`` keeps either its marts up to date in every call or has none.
    """
    update = Update(lake, store)
    rows, batches = not_applied(raw, update.before)
    if any(batches.values()):
        spark = lake.spark
        changed = _update_warehouse(update, Models(spark, rows, as_of), Models(spark, dict(raw), as_of))
        if with_marts:
            _update_marts(update, changed, as_of)
        for name, applied in batches.items():
            update.after = update.after.applying(name, applied)
        update.publish()
    else:
        for name in update.before.tables:
            held = store.read(name).count()
            update.summary.append((name, held, held, 0, 0))
    return lake.spark.createDataFrame(sorted(update.summary), SUMMARY)
