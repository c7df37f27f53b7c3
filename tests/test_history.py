"""Type-2 history: hand cases, replay equal to sequential runs, idempotence."""

import datetime as dt

from pyspark.sql import functions as F

from kedai.operators import history

UTC = dt.timezone.utc
T = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3, 4)]
SCHEMA = "customer_id bigint, email string, name string, country string, status string, " \
         "created_at timestamp_ntz, _batch_id string, _ingested_at timestamp"


def _rows():
    c = dt.datetime(2023, 12, 1)
    # Made-up profiles: a change, a change back to NULL, an unchanged re-send, a late key.
    return [
        (1, "a@x.io", "A", "SG", "active", c, "b1", T[0]),
        (2, "b@x.io", "B", "MY", "active", c, "b1", T[0]),
        (1, "a2@x.io", "A", "SG", "active", c + dt.timedelta(days=1), "b2", T[1]),
        (1, "a0@x.io", "A", "SG", "active", c, "b2", T[1]),
        (2, "b@x.io", "B", "MY", "active", c, "b2", T[1]),
        (2, "b@x.io", "B", None, "active", c, "b3", T[2]),
        (3, "c@x.io", "C", "TH", None, None, "b3", T[2]),
        (None, "n@x.io", "N", "ID", "active", c, "b3", T[2]),
        (1, "a2@x.io", "A", "SG", "active", c + dt.timedelta(days=1), "b4", T[3]),
    ]


def _key(df):
    rows = df.select("customer_id", "email", "country", "valid_from", "valid_to", "scd_id").collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_replay_equals_sequential_runs(spark):
    src = spark.createDataFrame(_rows(), SCHEMA)
    sequential = None
    for batch, t in [("b1", T[0]), ("b2", T[1]), ("b3", T[2]), ("b4", T[3])]:
        part = src.filter(F.col("_batch_id") == batch)
        sequential = history.scd2_customers(sequential, part, t)
        sequential = spark.createDataFrame(sequential.collect(), sequential.schema)
    replayed = history.replay_batches(None, src, "customer_id", history.CUSTOMER_TRACKED, ["created_at"])
    assert _key(replayed) == _key(sequential)
    # Grouping batches into two jobs gives the same history.
    first = history.replay_batches(None, src.filter(F.col("_batch_id").isin("b1", "b2")), "customer_id",
                                   history.CUSTOMER_TRACKED, ["created_at"])
    first = spark.createDataFrame(first.collect(), first.schema)
    second = history.replay_batches(first, src.filter(F.col("_batch_id").isin("b3", "b4")), "customer_id",
                                    history.CUSTOMER_TRACKED, ["created_at"])
    assert _key(second) == _key(replayed)


def test_expected_versions(spark):
    src = spark.createDataFrame(_rows(), SCHEMA)
    h = history.replay_batches(None, src, "customer_id", history.CUSTOMER_TRACKED, ["created_at"]).collect()
    by_id = {}
    for r in h:
        by_id.setdefault(r["customer_id"], []).append(r)
    assert None not in by_id
    assert [(r["email"], r["valid_to"] is None) for r in sorted(by_id[1], key=lambda r: r["valid_from"])] == [
        ("a@x.io", False), ("a2@x.io", True)]
    assert [r["country"] for r in sorted(by_id[2], key=lambda r: r["valid_from"])] == ["MY", None]
    assert len(by_id[3]) == 1
    for versions in by_id.values():
        assert sum(r["valid_to"] is None for r in versions) == 1


def test_rerun_changes_nothing(spark):
    src = spark.createDataFrame(_rows(), SCHEMA).drop("_batch_id", "_ingested_at")
    once = history.scd2_customers(None, src, T[3])
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = history.scd2_customers(once, src, T[3])
    assert _key(once) == _key(twice)


def test_stored_replay_resumes_after_a_stop(spark):
    import tempfile

    from kedai.plans.history_runs import replay_run
    from kedai.plans.table_sets import TableSet

    src = spark.createDataFrame(_rows(), SCHEMA)
    full = history.replay_batches(None, src, "customer_id", history.CUSTOMER_TRACKED, ["created_at"])
    store = TableSet(spark, tempfile.mkdtemp(prefix="kedai-history-"))
    # A first run sees only the first two batches, as if it stopped there.
    early = src.filter(F.col("_batch_id").isin("b1", "b2"))
    replay_run(store, "h", early, "customer_id", history.CUSTOMER_TRACKED, ["created_at"])
    # The restart is given every batch; only the ones after the last committed batch are applied.
    resumed = replay_run(store, "h", src, "customer_id", history.CUSTOMER_TRACKED, ["created_at"],
                         batches_per_commit=1)
    assert _key(resumed) == _key(full)
    again = replay_run(store, "h", src, "customer_id", history.CUSTOMER_TRACKED, ["created_at"])
    assert _key(again) == _key(full)


def test_a_run_writes_only_what_it_changes(spark, tmp_path):
    from kedai.plans.history_runs import snapshot_run
    from kedai.plans.table_sets import TableSet

    src = spark.createDataFrame(_rows(), SCHEMA).drop("_batch_id", "_ingested_at")
    store, args = TableSet(spark, str(tmp_path)), ("customer_id", history.CUSTOMER_TRACKED, ["created_at"])
    once = _key(snapshot_run(store, "h", src, T[2], *args))
    assert _key(snapshot_run(store, "h", src, T[2], *args)) == once and store.last().version == 1
    moved = src.withColumn("country", F.when(F.col("customer_id") == 2, "TH").otherwise(F.col("country")))
    twice = snapshot_run(store, "h", moved, T[3], *args)
    in_one_go = history.scd2_customers(history.scd2_customers(None, src, T[2]), moved, T[3])
    assert _key(twice) == _key(in_one_go) and len(once) < twice.count()
    added = store.last().tables["h"][-1]
    assert {row.customer_id for row in store.open(added.folder).collect()} == {2}
