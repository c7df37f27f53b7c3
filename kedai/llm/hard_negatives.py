"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's own kind.

Scores are exact integer inner products, found by the method of the Four
Russians. For every group of eight dimensions, an anchor's 256 subset sums are
computed once. A candidate's components are cut into bit planes, so that eight
bits of one plane form a byte that looks its sum up; the planes' sums are added
with shifts.

Anchors are compared with all rows in blocks: each task takes one bounded block
of anchors and one bounded slice of rows, and returns only the few best rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.llm.common import durable

# Scores of larger components could leave the range of a long.
LARGEST = 2.0 ** 26


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, one line per row and one column per anchor."""
    padding = ((0, 0), (0, -anchors.shape[1] % 8))
    anchors, rows = np.pad(anchors, padding), np.pad(rows, padding)
    largest = int(np.abs(rows).max(initial=0))
    bound = largest * int(np.abs(anchors).sum(axis=1).max(initial=0))
    kind = np.int32 if bound < 2 ** 30 else np.int64
    eights = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(eights), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + eights[:, bit, None]
    scores = np.zeros((len(rows), len(anchors)), kind)
    top = largest.bit_length()
    for plane in range(top, -1, -1):
        scores <<= 1
        indexes = np.packbits((rows >> plane & 1).astype(np.uint8), axis=1, bitorder="little")
        for group, index in zip(sums, indexes.T):
            # In two's complement, the top plane counts as negative.
            (np.subtract if plane == top else np.add)(scores, group[index], out=scores)
    return scores


def best_rows(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and lines of the ``count`` highest allowed scores of every column, ties to the upper line."""
    if not scores.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    masked = np.where(allowed, scores, np.iinfo(scores.dtype).min)
    last = max(0, len(scores) - count)
    column, line = np.nonzero(((masked >= np.partition(masked, last, axis=0)[last]) & allowed).T)
    order = np.lexsort((line, -scores[line, column].astype(np.int64), column))
    column, line = column[order], line[order]
    first = np.arange(len(column)) - np.searchsorted(column, column) < count
    return column[first], line[first]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    for line, vector in zip(matrix, vectors):
        line[:len(vector)] = vector
    return matrix


def _against_all(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], width: int, choose, schema: str) -> DataFrame:
    """``choose(scores, rows, anchors)`` for every slice of rows and every block of anchors."""
    slices, blocks = sizes
    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    def compare(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        part, found = part.sort_values("vec_id", ignore_index=True), []
        asked = asked.rename(columns=lambda name: name.removeprefix("anchor_"))
        for start in range(0, len(asked) if len(part) else 0, 256):
            some = asked.iloc[start:start + 256].reset_index(drop=True)
            found.append(choose(exact_scores(_matrix(some.vector, width), _matrix(part.vector, width)), part, some))
        return pd.concat(found) if found else pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})

    # Anchors are rows too: without names of their own, Spark can take their columns for those of the rows and drop them.
    asking = anchors.withColumn("block", number(blocks)).withColumn("slice", every(slices)) \
        .withColumnsRenamed({name: f"anchor_{name}" for name in anchors.columns})
    return rows.withColumn("slice", number(slices)).withColumn("block", every(blocks)).groupBy("slice", "block") \
        .cogroup(asking.groupBy("slice", "block")) \
        .applyInPandas(compare, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
                   scale: int = 256, slice_rows: int = 4_096, block_anchors: int = 2_048) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the hardest rows of other labels.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product with the anchor.
    Positives are an anchor's ``positives`` highest rows of its own label.
    Negatives score at most as high as the positive and at least 80% of it.
    Ties go to the smaller id.

    Rows take no part if their id, label or vector is null, or if a component is
    null, not finite or beyond 2**26 after scaling. Labels are whole numbers.
    Short vectors are filled up with zeros. Of rows that share an id, the one with the
    smallest label, then vector, counts. An anchor without positives or negatives
    gives no rows; other columns are ignored.
    """
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.when(
        ~F.isnan(x) & (F.abs(x * scale) < LARGEST), F.floor(x * scale)))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"),
                          scaled.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")) \
        .filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    rows = durable(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row"))
                   .select("vec_id", "row.*"))
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sizes = max(1, -(-total // slice_rows)), max(1, -(-anchors.count() // block_anchors))

    def same_label(scores: np.ndarray, part: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        ids, labels = part.vec_id.to_numpy()[:, None], part.label.to_numpy()[:, None]
        allowed = (labels == some.label.to_numpy()) & (ids != some.vec_id.to_numpy())
        anchor, row = best_rows(scores, allowed, positives)
        return pd.DataFrame({"anchor_id": some.vec_id.to_numpy()[anchor], "id": ids[row, 0], "score": scores[row, anchor]})

    def other_labels(scores: np.ndarray, part: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        ids, others = part.vec_id.to_numpy(), part.label.to_numpy()[:, None] != some.label.to_numpy()
        found = []
        for place in range(positives):
            has = np.array([len(near) > place for near in some.near_ids])
            near = np.array([ids_[place] if ok else 0 for ids_, ok in zip(some.near_ids, has)], np.int64)
            limit = np.array([values[place] if ok else 0 for values, ok in zip(some.near_scores, has)], np.int64)
            anchor, row = best_rows(scores, others & has & (scores <= limit) & (5 * scores.astype(np.int64) >= 4 * limit),
                                    negatives)
            found.append(pd.DataFrame({"anchor_id": some.vec_id.to_numpy()[anchor], "positive_id": near[anchor],
                                       "positive_score": limit[anchor], "id": ids[row], "score": scores[row, anchor]}))
        return pd.concat(found)

    def first(found: DataFrame, count: int, *key: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).filter(F.col("rank") <= count)

    near = first(_against_all(rows, anchors, sizes, width or 0, same_label, "anchor_id long, id long, score long"),
                 positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
                                                               .alias("near")) \
        .select("vec_id", F.col("near.id").alias("near_ids"), F.col("near.score").alias("near_scores"))
    asked = durable(anchors.join(near, "vec_id"))
    found = _against_all(rows, asked, sizes, width or 0, other_labels,
                         "anchor_id long, positive_id long, positive_score long, id long, score long")
    return first(found, negatives, "anchor_id", "positive_id") \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
