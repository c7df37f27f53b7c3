"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words; a document's expected number of
copies is its source's target over the source's size. Walking through a source,
the expected copies are summed, one random offset is added, and a document is
emitted once per whole number that the sum crosses. Documents are walked from
small to large, which keeps the words taken within about one document of the
target.

The running position is built from three levels (sizes of a source, slices of a
size, documents of a slice), so no task orders a whole source even if one source
or one repeated text holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.common import count_words, durable, read_table, text_of

WEIGHTS = (5, 2, 1)
SLICE_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, ceiling: float) -> DataFrame:
    """Target words per source: ``share`` of all words split by weight, none above ``ceiling`` times its size.

    Sources take the weights in turn, ordered by code point with null last. What
    a full source can't take goes to the others by weight, which amounts to one
    level: every source gets the smaller of its ceiling and level times weight.
    The table has one row per source and is ordered in one task.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source_key") == "", "source_key")) - 1) % len(weights)
    by_fill = Window.orderBy("fill", "source_key")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(ceiling)))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                              - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
        .withColumn("level", F.first(F.when(F.col("level") < F.col("fill"), F.col("level")), True).over(everything))
        .select("source_key", "source_size",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                ceiling: float = 2.0, seed: int = 17, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text") -> DataFrame:
    """How often each document enters the mix.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source), ``copies`` and ``taken`` (size
    times copies). A null text has size 0 and a null source is a source of its
    own. Repeated rows count as separate documents. The same input and seed
    give the same mix; an empty input gives an empty result.
    """
    sized = durable(documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("source_key"),
        count_words(text_of(text_column)).alias("size")))
    # Even if all documents had one source and size, a slice would hold about SLICE_ROWS of them.
    slices = 64 + sized.count() // SLICE_ROWS
    sized = sized.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slices)))
    targets = source_targets(sized, weights, share, ceiling)

    by_slice = durable(sized.groupBy("source_key", "size", "slice").agg(F.count("*").alias("documents")))
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    by_size = by_slice.groupBy("source_key", "size").agg(F.sum("documents").alias("documents")) \
        .select("source_key", "size", F.sum("documents").over(earlier("source_key", "size")).alias("smaller"))
    starts = by_slice.withColumn("sliced", F.sum("documents").over(earlier("source_key", "size", "slice"))) \
        .join(by_size, ["source_key", "size"]) \
        .select("source_key", "size", "slice",
                (F.coalesce("smaller", F.lit(0)) + F.coalesce("sliced", F.lit(0))).alias("start")) \
        .join(targets, "source_key")

    place = F.row_number().over(Window.partitionBy("source_key", "size", "slice").orderBy("doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(F.col("offset") + F.col("part") * F.col("place")) \
        - F.floor(F.col("offset") + F.col("part") * (F.col("place") - 1))
    return (
        sized.withColumn("place", place).join(starts, ["source_key", "size", "slice"])
        .withColumn("place", F.col("place") + F.col("start"))
        .withColumn("offset", offset)
        .withColumn("whole", F.floor(expected)).withColumn("part", expected - F.col("whole"))
        .withColumn("copies", (F.col("whole") + crossed).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix_documents(documents: DataFrame, copy_column: str | None = None, **options) -> DataFrame:
    """The mixed corpus itself: every document with all its columns, repeated as often as the mix takes it.

    ``copy_column`` names a column to add that numbers a document's copies from 1;
    it takes the place of a column that already has this name.
    Expects distinct ids: rows that share an id would each be repeated for all of them.
    """
    copies = mix_sources(documents, **options).filter("copies > 0") \
        .select(F.col("doc_id").alias("_mixed_id"), F.col("copies").cast("int").alias("_copies"))
    id_column = options.get("id_column", "doc_id")
    return documents.join(copies, F.col(id_column).eqNullSafe(F.col("_mixed_id"))) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))) \
        .select(*[documents[c] for c in documents.columns if c != copy_column], *([F.col("_copy").alias(copy_column)] if copy_column else []))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over the whole documents table."""
    return mix_sources(read_table(spark, folder, "documents"))
