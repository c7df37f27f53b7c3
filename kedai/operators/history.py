"""Type-2 history (slowly changing dimensions) as set-based DataFrame operations.

A history row is a *version* of a key: the tracked attributes, carried
attributes (such as the creation time), ``scd_id``, ``updated_at``,
``valid_from`` and ``valid_to`` (NULL for the open version).

Applying a snapshot run at time *t*: a new key opens a version; a key whose
tracked attributes differ (NULL-safe) from its open version has that version
closed at *t* and a new one opened at *t*; an unchanged key, or one absent
from the source, stays as it is. Each key contributes one source row per run,
chosen as the latest creation time, ties to the greatest tracked values
(NULL lowest); the choice is a ``max`` over a struct, so it is a map-side
combined aggregate even for a key that has a third of all rows.

Applying many runs in order is done in one pass instead of one job per run.
Because an unchanged appearance equals the open version, a key changes at an
appearance exactly when its tracked values differ from the previous
appearance's. A window ordered by run time over each key's appearances (at
most one per run, so bounded by the number of runs, not by data volume)
finds the changes with ``lag`` and closes versions with ``lead``. The open
versions of an existing history take part as the earliest appearances, so a
replay can resume from any committed history, and re-applying the last run
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.functions import surrogate_key
from kedai.functions.keys import time_text
from kedai.session import lit_instant

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _null_safe_equal(cols: Sequence[str], left: str, right: str) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def latest_per_key(source: DataFrame, key: str, tracked: Sequence[str], carried_order: str,
                   carried: Sequence[str], run_cols: Sequence[str] = ()) -> DataFrame:
    """One source row per key (and per run): latest ``carried_order``, ties to greatest tracked."""
    other_carried = [c for c in carried if c != carried_order]
    pick = F.max(F.struct(*[F.col(c) for c in [carried_order, *tracked, *other_carried]])).alias("_pick")
    grouped = source.filter(F.col(key).isNotNull()).groupBy(key, *run_cols).agg(pick)
    return grouped.select(key, *run_cols, *[F.col(f"_pick.{c}").alias(c) for c in [*tracked, *carried]])


def apply_runs(history: DataFrame | None, appearances: DataFrame, key: str, tracked: Sequence[str],
               carried: Sequence[str], changes_only: bool = False) -> DataFrame:
    """Apply runs to a history in run order.

    ``appearances`` holds at most one row per key and run, with columns
    ``key``, the tracked and carried columns, ``_run_time`` (timestamp) and
    ``_run_order`` (a string breaking ties between runs of equal time).
    Returns the complete next history, or with ``changes_only`` the versions that
    the runs opened or closed.
    """
    body = [key, *tracked, *carried]
    new = appearances.select(
        *body, "_run_time", "_run_order", F.lit(False).alias("_existing"),
        F.lit(None).cast("string").alias("scd_id"), F.lit(None).cast("timestamp").alias("updated_at"),
    )
    frames = [new]
    closed = None
    if history is not None:
        open_versions = history.filter(F.col("valid_to").isNull()).select(
            *body, F.col("valid_from").alias("_run_time"), F.lit("").alias("_run_order"),
            F.lit(True).alias("_existing"), "scd_id", "updated_at",
        )
        frames.append(open_versions)
        closed = history.filter(F.col("valid_to").isNotNull())
    rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    # Existing open versions sort first among rows of equal time, so that
    # re-applying the run that opened them compares equal and changes nothing.
    order = [F.col("_run_time"), F.col("_existing").desc(), F.col("_run_order")]
    by_key = Window.partitionBy(key).orderBy(*order)
    prev = rows.select(
        "*",
        F.lag(F.lit(1)).over(by_key).alias("_has_prev"),
        *[F.lag(F.col(c)).over(by_key).alias(f"_prev_{c}") for c in tracked],
    )
    changed = F.col("_has_prev").isNull() | ~_null_safe_equal(tracked, "", "_prev_")
    starts = prev.filter(F.col("_existing") | changed)
    versions = starts.select(
        *body,
        F.coalesce("scd_id", surrogate_key(F.col(key), time_text("_run_time"))).alias("scd_id"),
        F.coalesce("updated_at", "_run_time").alias("updated_at"),
        F.col("_run_time").alias("valid_from"),
        F.lead("_run_time").over(by_key).alias("valid_to"),
        "_existing",
    )
    if changes_only:
        return versions.filter("NOT _existing OR valid_to IS NOT NULL").drop("_existing")
    versions = versions.drop("_existing")
    if closed is not None:
        versions = closed.select(*body, *VERSION_COLUMNS).unionByName(versions)
    return versions


def snapshot(history: DataFrame | None, source: DataFrame, key: str, tracked: Sequence[str],
             carried: Sequence[str], run_time: dt.datetime, order_by: str = "created_at",
             changes_only: bool = False) -> DataFrame:
    """Apply one snapshot run at ``run_time``; returns what ``apply_runs`` does."""
    latest = latest_per_key(source, key, tracked, order_by, carried)
    appearances = latest.select("*", lit_instant(run_time).alias("_run_time"), F.lit("~").alias("_run_order"))
    return apply_runs(history, appearances, key, tracked, carried, changes_only)


def replay_batches(history: DataFrame | None, source: DataFrame, key: str, tracked: Sequence[str],
                   carried: Sequence[str], batch_col: str = "_batch_id", time_col: str = "_ingested_at",
                   order_by: str = "created_at", changes_only: bool = False) -> DataFrame:
    """Apply every landing batch of ``source`` as one snapshot run, in landing order.

    A batch's run time is the latest ``time_col`` of its rows; equal times are
    ordered by batch id. Only the batch's own rows are its source.
    """
    batch_time = source.groupBy(batch_col).agg(F.max(time_col).alias("_run_time"))
    latest = latest_per_key(source, key, tracked, order_by, carried, run_cols=[batch_col])
    appearances = latest.join(batch_time, batch_col).withColumnRenamed(batch_col, "_run_order")
    return apply_runs(history, appearances, key, tracked, carried, changes_only)


CUSTOMER_TRACKED = ["email", "name", "country", "status"]
PRODUCT_TRACKED = ["title", "category", "brand", "active"]


def scd2_customers(history: DataFrame | None, stg_customers: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Customer history keyed on ``customer_id``; tracks email, name, country and status."""
    out = snapshot(history, stg_customers, "customer_id", CUSTOMER_TRACKED, ["created_at"], run_time)
    return out.select("customer_id", *CUSTOMER_TRACKED, "created_at", *VERSION_COLUMNS)


def scd2_products(history: DataFrame | None, stg_products: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Catalogue history keyed on ``product_id``; tracks title, category, brand and active."""
    out = snapshot(history, stg_products, "product_id", PRODUCT_TRACKED, ["created_at"], run_time)
    return out.select("product_id", *PRODUCT_TRACKED, "created_at", *VERSION_COLUMNS)


def profiles_and_closures(staged: DataFrame, key: str = "customer_id", tracked: Sequence[str] = CUSTOMER_TRACKED,
                          batch_col: str = "_batch_id", time_col: str = "_ingested_at") -> DataFrame:
    """What each landing batch says about each customer: a profile, or that the account is closed.

    An account is closed when one of its latest rows in the batch has ``_op``
    ``D``. Such a row has ``_closed`` set and an empty profile, so that a replay
    that tracks ``_closed`` too ends the open version there and opens a new one
    when the customer returns.
    """
    closing = F.coalesce(F.col("_op") == "D", F.lit(False))
    seen = staged.groupBy(key, batch_col).agg(
        F.max(F.struct(F.col(time_col), closing.alias("_closed"))).alias("_latest"),
        F.max(F.when(~closing, F.struct("created_at", *tracked))).alias("_profile"))
    profile = [F.when(~F.col("_latest._closed"), F.col(f"_profile.{c}")).alias(c) for c in [*tracked, "created_at"]]
    return seen.select(key, *profile, F.col("_latest._closed").alias("_closed"), batch_col,
                       F.col(f"_latest.{time_col}").alias(time_col))


# Reference SQL (DuckDB) over views named as the raw tables. The source row of
# a key in a run is the first by (created_at, tracked columns) descending with
# NULL lowest; versions follow the rules above.
def _snapshot_sql(key: str, tracked: list[str], staged: str, t1: str, t2: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["created_at", *tracked])
    cols = ", ".join([key, *tracked, "created_at"])
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in tracked)
    sk = ("md5(concat_ws('-', CAST({k} AS VARCHAR), "
          "strftime(timezone('UTC', {t}), '%Y-%m-%d %H:%M:%S')))")

    def pick(where: str) -> str:
        return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
                f"FROM ({staged}) WHERE {key} IS NOT NULL AND {where}) WHERE rn = 1")

    return f"""
WITH run1 AS ({pick(f"_ingested_at < {t1}")}),
     run2 AS ({pick("true")})
SELECT {cols}, {sk.format(k=key, t=t1)} AS scd_id, {t1} AS updated_at, {t1} AS valid_from,
       CASE WHEN EXISTS (SELECT 1 FROM run2 b WHERE b.{key} = a.{key} AND NOT ({same})) THEN {t2} END AS valid_to
FROM run1 a
UNION ALL
SELECT {cols}, {sk.format(k=key, t=t2)}, {t2}, {t2}, CAST(NULL AS TIMESTAMPTZ)
FROM run2 b
WHERE NOT EXISTS (SELECT 1 FROM run1 a WHERE a.{key} = b.{key} AND {same})"""


_T1 = "TIMESTAMPTZ '2024-02-15 00:00:00+00'"
_T2 = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
_STAGED_CUSTOMERS = """SELECT customer_id, lower(email) AS email, nullif(trim(name, ' '), '') AS name,
       nullif(trim(country, ' '), '') AS country, nullif(trim(status, ' '), '') AS status,
       timezone('UTC', created_at) AS created_at, _ingested_at, _batch_id FROM customers_raw"""
_STAGED_PRODUCTS = """SELECT product_id, trim(title, ' ') AS title, trim(category, ' ') AS category,
       trim(brand, ' ') AS brand, active, timezone('UTC', created_at) AS created_at, _ingested_at FROM products_raw"""

SNAPSHOT_CUSTOMERS_SCD2_SQL = _snapshot_sql("customer_id", CUSTOMER_TRACKED, _STAGED_CUSTOMERS, _T1, _T2)
SNAPSHOT_PRODUCTS_SCD2_SQL = _snapshot_sql("product_id", PRODUCT_TRACKED, _STAGED_PRODUCTS, _T1, _T2)

def _replay_sql(key: str, tracked: list[str], staged: str, raw: str) -> str:
    cols = ", ".join([key, *tracked, "created_at"])
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["created_at", *tracked])
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM prev_{c}" for c in tracked)
    prev = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    return f"""
SELECT {cols},
       md5(concat_ws('-', CAST({key} AS VARCHAR), strftime(timezone('UTC', run_time), '%Y-%m-%d %H:%M:%S')))
         AS scd_id,
       run_time AS updated_at, run_time AS valid_from,
       lead(run_time) OVER (PARTITION BY {key} ORDER BY run_time, _batch_id) AS valid_to
FROM (
  SELECT *, lag(1) OVER w AS has_prev, {prev}
  FROM (
    SELECT s.*, b.run_time FROM (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, _batch_id ORDER BY {order}) AS rn
                     FROM ({staged}) WHERE {key} IS NOT NULL) WHERE rn = 1) s
    JOIN (SELECT _batch_id, max(_ingested_at) AS run_time FROM {raw} GROUP BY _batch_id) b
      ON s._batch_id = b._batch_id)
  WINDOW w AS (PARTITION BY {key} ORDER BY run_time, _batch_id))
WHERE has_prev IS NULL OR NOT ({same})"""


REPLAY_CUSTOMER_HISTORY_SQL = _replay_sql("customer_id", CUSTOMER_TRACKED, _STAGED_CUSTOMERS, "customers_raw")
REPLAY_PRODUCT_HISTORY_SQL = _replay_sql(
    "product_id", PRODUCT_TRACKED, _STAGED_PRODUCTS.replace("_ingested_at FROM", "_ingested_at, _batch_id FROM"),
    "products_raw")
