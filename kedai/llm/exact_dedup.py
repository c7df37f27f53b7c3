"""Exact deduplication through an extendible-hash index of text keys.

The index lives in shared files. Its directory starts as one bucket and
doubles wherever a bucket holds more keys than ``bucket_keys``, so every bucket
covers one range of key prefixes and stays small enough for one task. Inside a
bucket, texts with the same 64-bit key form a chain: grouping compares their
bytes, so colliding texts become separate entries.

Copies are combined before the shuffle, which leaves at most one row per text
and map task even when a third of all rows are the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.common import durable, lower_ascii, read_table, sha256_hex, text_of


def split_directory(keys: DataFrame, bucket_keys: int, max_depth: int) -> DataFrame:
    """The directory of the index: one row per cell (key prefix of ``max_depth`` bits) with its bucket.

    A bucket is the shortest prefix with at most ``bucket_keys`` distinct keys.
    The table has at most 2 ** max_depth rows, whatever the input.
    """
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("cell")).agg(F.count("*").alias("keys"))
    prefixes = cells.select("cell", "keys", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")) \
        .withColumn("prefix", F.expr(f"shiftright(cell, {max_depth} - depth)"))
    fitting = prefixes.groupBy("depth", "prefix").agg(F.sum("keys").alias("in_bucket")) \
        .filter((F.col("in_bucket") <= bucket_keys) | (F.col("depth") == max_depth))
    return prefixes.join(fitting, ["depth", "prefix"]).groupBy("cell") \
        .agg(F.min(F.struct("depth", "prefix")).alias("bucket"))


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index entries, one per distinct text: ``key``, ``text_sha256``, ``keep_id``, ``group_size``."""
    bodies = documents.select(F.col(id_column).cast("long").alias("id"),
                              lower_ascii(text_of(text_column)).alias("body"))
    return bodies.groupBy(F.xxhash64("body").alias("key"), "body") \
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")) \
        .select("key", sha256_hex(F.col("body")).alias("text_sha256"), "keep_id", "group_size")


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 bucket_keys: int = 1_000_000, max_depth: int = 14) -> DataFrame:
    """Every document with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. The largest id of a group stays. Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. A null
    id only stays in a group without any other id, and rows that repeat the
    kept id are all marked as kept. Other input columns are ignored, and an
    empty input gives an empty result.
    """
    entries = durable(build_index(documents, id_column, text_column))
    directory = split_directory(entries.select("key").distinct(), bucket_keys, max_depth)
    cell = F.shiftrightunsigned("key", 64 - max_depth).alias("cell")
    index = durable(entries.withColumn("cell", cell).join(F.broadcast(directory), "cell")
                    .repartition("bucket").sortWithinPartitions("bucket", "key").drop("cell", "bucket"))
    body = lower_ascii(text_of(text_column))
    probes = documents.select(F.col(id_column).cast("long").alias("doc_id"), body.alias("body")) \
        .select("doc_id", F.xxhash64("body").alias("key"), sha256_hex(F.col("body")).alias("text_sha256"))
    return probes.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents whose id is the largest of their group of equal texts, with all their columns."""
    keep = build_index(documents, id_column, text_column).select(F.col("keep_id").alias("_keep_id"))
    return documents.join(keep, F.col(id_column).eqNullSafe(F.col("_keep_id")), "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy groups of the whole documents table."""
    return exact_groups(read_table(spark, folder, "documents"))
