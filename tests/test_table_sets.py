"""Table sets: commits, writers at the same time, removals and compaction."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from kedai.plans.table_sets import ChangedMeanwhile, Part, TableSet


@pytest.fixture
def store(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


def ids(df):
    return sorted((row.x for row in df.collect()), key=lambda x: (x is not None, x))


def rows(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "x bigint")


def test_failed_write_keeps_the_previous_tables(spark, store):
    store.replace_all({"a": rows(spark, 1, 2), "b": rows(spark, 3)})
    broken = rows(spark, 1).withColumn("x", F.assert_true(F.lit(False)).cast("bigint"))
    with pytest.raises(Exception):
        store.replace_all({"a": rows(spark, 9), "b": broken})
    assert store.last().version == 1 and ids(store.read("a")) == [1, 2] and ids(store.read("b")) == [3]


def test_writers_at_the_same_time_lose_nothing(spark, store):
    def add(n):
        folder, _ = store.write(rows(spark, *[n] * (n + 1)), "t")
        return store.publish(lambda last: last.adding("t", folder)).version

    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(add, range(4)))
    assert sorted(versions) == [1, 2, 3, 4]
    assert ids(store.read("t")) == [0, 1, 1, 2, 2, 2, 3, 3, 3, 3]
    for n, version in enumerate(versions):
        assert n in ids(store.read("t", store.at(version)))


def test_a_change_of_outdated_tables_is_refused(spark, store):
    before = store.last()
    store.replace_all({"a": rows(spark, 1)})
    with pytest.raises(ChangedMeanwhile):
        store.publish(lambda last: last.with_table("a", []), before, ["a"])
    assert ids(store.read("a")) == [1]


def test_an_unreadable_commit_is_an_error(spark, store, tmp_path):
    store.replace_all({"a": rows(spark, 1)})
    # Deliberately corrupted commit, with the checksum that local file systems keep taken away.
    (tmp_path / "commits" / ".00000001.json.crc").unlink(missing_ok=True)
    (tmp_path / "commits" / "00000001.json").write_text("{")
    with pytest.raises(ValueError):
        store.replace_all({"a": rows(spark, 2)})


def test_removed_rows_can_return(spark, store):
    store.replace_all({"a": rows(spark, 1, 2, 2, None, 3)})
    removal = store.write_removal(rows(spark, 2, None), "a")
    folder, _ = store.write(rows(spark, 2), "a")
    store.publish(lambda last: last.removing("a", removal).adding("a", folder))
    assert ids(store.read("a")) == [1, 2, 3]
    assert ids(store.read("a", store.at(1))) == [None, 1, 2, 2, 3]


def test_compaction_keeps_rows_and_later_additions(spark, store):
    for n in range(4):
        folder, _ = store.write(rows(spark, n, n), "t")
        store.publish(lambda last: last.adding("t", folder))
    write_all = store.write_all

    def write_slowly(tables):
        # A load lands while the merged file is written; readers still see every old file.
        written = write_all(tables)
        folder, _ = store.write(rows(spark, 7), "t")
        store.publish(lambda last: last.adding("t", folder))
        assert ids(store.read("t")) == [0, 0, 1, 1, 2, 2, 3, 3, 7]
        return written

    store.write_all = write_slowly
    store.compact(["t"])
    store.write_all = write_all
    assert ids(store.read("t")) == [0, 0, 1, 1, 2, 2, 3, 3, 7] and len(store.last().tables["t"]) == 2
    version = store.compact(["t"]).version
    assert store.compact(["t"]).version == version and len(store.last().tables["t"]) == 1
    store.remove_unused()
    assert ids(store.read("t")) == [0, 0, 1, 1, 2, 2, 3, 3, 7] and store.unused() == []


def test_compaction_into_several_files(spark, store):
    parts = {f"p{n}": store.write(spark.range(n * 1000, n * 1000 + 1000).withColumnRenamed("id", "x"), "t")[0] for n in range(6)}
    for folder in parts.values():
        store.publish(lambda last: last.adding("t", folder))
    size = sum(map(sum, store.file_sizes("t", store.last()).values()))
    small = size // 12
    after = store.compact(["t"], small_bytes=small, file_bytes=size // 4, order=["x"])
    sizes, = store.file_sizes("t", after).values()
    assert len(sizes) > 2 and sum(found < small for found in sizes) <= 1 and store.read("t").count() == 6000


def test_many_folders_are_listed_in_few_tasks_and_once(spark, store):
    folder, _ = store.write(spark.range(40).selectExpr("id AS x"), "t", split_by="x")
    store.publish(lambda last: last.with_table("t", [Part(f"{folder}/_part={n}") for n in range(40)]))
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()

    def tasks(group, action):
        context.setJobGroup(group, group)
        try:
            action()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
        return [tracker.getStageInfo(stage).numTasks for stage in stages]

    found = tasks("first-listing", lambda: store.file_sizes("t", store.last()))
    assert found and max(found) <= 4 * context.defaultParallelism
    assert tasks("second-listing", lambda: store.file_sizes("t", store.last())) == []
    assert all(len(sizes) == 1 for sizes in store.file_sizes("t", store.last()).values())


def test_stored_tables_halve_surrogate_keys(spark, store):
    keys = spark.range(20_000).selectExpr("md5(CAST(id AS STRING)) AS key").coalesce(1)
    folder, count = store.write(keys, "t")
    store.publish_folders({"t": folder})
    (sizes,) = store.file_sizes("t", store.last()).values()
    assert sum(sizes) < 0.7 * 32 * count
