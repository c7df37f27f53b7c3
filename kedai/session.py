"""Session settings shared by every job.

All business times are UTC instants; staging turns them into UTC wall-clock
times, which only works when the session zone is UTC. Every job therefore
pins the zone before it builds a plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

UTC = dt.timezone.utc

# The reporting instant every job uses unless told otherwise: the close of the
# first quarter of 2024, midnight UTC.
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (day buckets and wall-clock casts)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let each task list many folders: by default every folder takes a task of its own, which costs more than the listing."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(name, "10000")) > tasks:
        spark.conf.set(name, str(tasks))


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "kedai") -> SparkSession:
    """A session configured for the warehouse jobs.

    Adaptive execution is on so that joins whose build side turns out small
    become broadcast joins at run time (a measured size, not a guess), skewed
    partitions such as a reseller's orders or a best-selling product are split,
    and shuffle partitions coalesce to the data actually produced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return ensure_utc(builder.getOrCreate())


def lit_instant(value: dt.datetime):
    """A timestamp literal for an instant (naive values are taken as UTC).

    Built from ISO text with an explicit offset, so it does not depend on the
    Python process's local zone.
    """
    from pyspark.sql import functions as F

    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value.astimezone(UTC).isoformat()).cast("timestamp")


def lit_wallclock(value: dt.datetime):
    """The UTC wall-clock time of an instant, as a timestamp_ntz literal."""
    from pyspark.sql import functions as F

    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
