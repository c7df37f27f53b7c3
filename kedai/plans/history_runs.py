"""Stored type-2 histories: snapshot runs and batch replays.

A run writes only the versions that it opens or closes. A version that it closes takes
the place of the open one, through a removal by version id; all other
versions stay in the files they are in. The commit also holds the last batch that a replay
applied, so a stopped replay resumes after exactly the batches it committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.operators import history
from kedai.plans.table_sets import Commit, TableSet


def _open_versions(store: TableSet, table: str, before: Commit) -> DataFrame | None:
    return store.read(table, before).filter("valid_to IS NULL") if table in before.tables else None


def _commit_changes(store: TableSet, table: str, changes: DataFrame, before: Commit,
                    applied: dict[str, int] | None = None) -> None:
    """Commit opened and closed versions; a run that changes nothing and applies no batch commits nothing."""
    folder, rows = store.write(changes, table)
    was_open = F.lit(None).cast("timestamp").alias("valid_to")
    removal = store.write_removal(store.open(folder).filter("valid_to IS NOT NULL").select("scd_id", was_open), table) \
        if rows and table in before.tables else None

    def change(last: Commit) -> Commit:
        if removal:
            last = last.removing(table, removal)
        if rows or table not in before.tables:
            last = last.adding(table, folder)
        return last.applying(table, applied) if applied else last

    store.publish(change, before, [table])


def snapshot_run(store: TableSet, table: str, source: DataFrame, run_time: dt.datetime, key: str,
                 tracked: list[str], carried: list[str]) -> DataFrame:
    """Apply one snapshot run to the stored history ``table`` and return the whole history."""
    before = store.last()
    changes = history.snapshot(_open_versions(store, table, before), source, key, tracked, carried, run_time,
                               changes_only=True)
    _commit_changes(store, table, changes.select(key, *tracked, *carried, *history.VERSION_COLUMNS), before)
    return store.read(table)


def replay_run(store: TableSet, table: str, source: DataFrame, key: str, tracked: list[str], carried: list[str],
               batches_per_commit: int | None = None, batch_col: str = "_batch_id",
               time_col: str = "_ingested_at") -> DataFrame:
    """Apply the landing batches of ``source`` not yet applied, in landing order.

    With ``batches_per_commit`` the batches are committed in groups of that
    size, each group as one job; the result does not depend on the grouping.
    """
    def up_to(batch: tuple[int, str]) -> Column:
        time, batch_id = batch
        return (F.col("_t") < time) | ((F.col("_t") == time) & (F.col(batch_col) <= F.lit(batch_id)))

    batches = source.groupBy(batch_col).agg(F.unix_micros(F.max(time_col)).alias("_t"))
    # The last batch of every earlier commit, with its time.
    done = max(((time, batch) for batch, time in store.last().applied.get(table, {}).items()), default=None)
    todo = batches if done is None else batches.filter(~up_to(done))
    if batches_per_commit:
        # The last batch of every group; the list has one row per landing batch (hourly loads), not per data row.
        ordered = [(r["_t"], r[batch_col]) for r in todo.orderBy("_t", batch_col).collect()]
        ends = ordered[batches_per_commit - 1::batches_per_commit]
        ends += ordered[-1:] if ordered and ordered[-1] not in ends else []
    else:
        last = todo.agg(F.max(F.struct("_t", batch_col)).alias("last")).first()["last"]
        ends = [] if last is None else [(last["_t"], last[batch_col])]
    for end in ends:
        group = batches.filter(up_to(end)) if done is None else batches.filter(up_to(end) & ~up_to(done))
        before = store.last()
        changes = history.replay_batches(_open_versions(store, table, before),
                                         source.join(group.select(batch_col), batch_col, "left_semi"),
                                         key, tracked, carried, batch_col, time_col, changes_only=True)
        _commit_changes(store, table, changes.select(key, *tracked, *carried, *history.VERSION_COLUMNS), before,
                        {end[1]: end[0]})
        done = end
    return store.read(table)
