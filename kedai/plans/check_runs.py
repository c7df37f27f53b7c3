"""Check runs that read only the rows landed since the last run.

Partial results of every run are kept, and how often each value of a distinct-value check's
column was seen. Together they give the values of a scan of all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.operators import partial_checks
from kedai.operators.checks import SUITE_COLUMNS, Check
from kedai.plans.incremental import not_applied
from kedai.plans.table_sets import Commit, TableSet
from kedai.session import AS_OF, lit_instant


def run_on_new_rows(store: TableSet, raw: Mapping[str, DataFrame], build: Callable[[Mapping[str, DataFrame]], dict],
                    checks: Sequence[Check], as_of: dt.datetime = AS_OF) -> DataFrame:
    """Results of ``checks`` over all rows of ``raw``, in the layout of a suite.

    ``build`` makes the checked tables from raw rows, each row on its own (as staging does).
    The results so far are in ``store``, which belongs to one suite: after a
    change of the checks, start a new one.
    """
    before = store.last()
    rows, batches = not_applied(raw, before)
    tables = build(rows)
    if any(batches.values()) or not before.tables:
        now = F.lit("run")
        folders = {"partials": store.write(partial_checks.partial_results(tables, checks, now).drop("part"), "partials")[0]}
        counts = partial_checks.value_counts(tables, checks, now)
        if counts is not None:
            folders["values"] = store.write(counts.drop("part"), "values")[0]
            found = store.open(folders["values"])
            known = store.read("values", before).withColumnRenamed("seen", "earlier") if "values" in before.tables \
                else found.select("column", "value", F.lit(0).cast("bigint").alias("earlier")).limit(0)
            times = found.join(known, ["column", "value"], "left").groupBy("column", "value", "seen") \
                .agg(F.coalesce(F.sum("earlier"), F.lit(0)).alias("earlier"))
            turns = times.select("column", F.when(F.col("earlier") == 0, now).alias("first"),
                                 F.when((F.col("earlier") < 2) & (F.col("earlier") + F.col("seen") > 1), now).alias("second"))
            folders["distinct"] = store.write(partial_checks.distinct_partials(turns).drop("part"), "distinct")[0]

        def add(last: Commit) -> Commit:
            for name, folder in folders.items():
                last = last.adding(name, folder)
            for name, applied in batches.items():
                last = last.applying(name, applied)
            return last

        store.publish(add, before, folders)
    kept = store.read("partials")
    if "distinct" in store.last().tables:
        kept = kept.unionByName(store.read("distinct"), allowMissingColumns=True)
    merged = kept.groupBy("check_key").agg(*[merge(name).alias(name) for name, merge in partial_checks.MERGED.items()])
    defined = partial_checks.definitions(store.spark, tables, checks)
    return partial_checks.finished(defined.join(merged, "check_key", "left").withColumn("run_at", lit_instant(as_of))) \
        .select(*SUITE_COLUMNS)
