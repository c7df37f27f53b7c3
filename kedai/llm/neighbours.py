"""Approximate nearest neighbours through a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then filed in one leaf
of each tree. A query opens the most promising leaves of all trees through one
shared priority queue, and all vectors in those leaves are scored exactly.

Equal vectors are filed once, with the few smallest ids that an answer could
need, so a vector that a third of all rows share costs no more than any other.
Leaves are cut into slices of bounded size, each compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.common import durable, read_table
from kedai.llm.forest import Tree, fit_tree, search_leaves

FOUND = "query_uid long, uid long, score double"


def _usable(vector: str, length: int | None):
    """Vectors of the common length with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return usable if length is None else usable & (F.size(vector) == length)


def _fit_forest(units: DataFrame, trees: int, leaves: int, sample_rows: int, seed: int) -> list[Tree]:
    sampled = units.orderBy(F.xxhash64("uid", F.lit(seed)), "uid").limit(sample_rows).select("vector").collect()
    sample = np.array([row.vector for row in sampled], np.float64)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else sample
    rng = np.random.default_rng(seed)
    return [fit_tree(sample, max(1, -(-len(sample) // leaves)), rng) for _ in range(trees)]


def nearest_neighbours(vectors: DataFrame, is_query, neighbours: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", trees: int = 4, leaves: int = 64,
                       opened: float = 0.3, sample_rows: int = 20_000, slice_rows: int = 4_096,
                       seed: int = 11) -> DataFrame:
    """The nearest found vectors by cosine for every row that ``is_query`` (a condition) selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties to the smaller id; a row is never its own neighbour. Null ids
    and vectors that are null, all zero, or of another length than the vector
    with the smallest id, or that hold null or non-finite components, take no
    part. ``opened`` is the share of all leaves that a query looks into: more
    leaves find more of the true neighbours. Where these leaves hold too few
    vectors for an answer, further ones are opened. Scores that agree in 12
    decimals tie, as those of vectors of one direction and different lengths do. Rows that share
    an id are rows of their own. Trees are fitted on at most ``sample_rows`` distinct
    vectors. Other columns are ignored, and an empty input gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter("vec_id IS NOT NULL")
    usable = rows.filter(_usable("vector", None))
    shortest = usable.agg(F.min_by(F.size("vector"), "vec_id")).first()[0]
    rows = durable(usable.filter(F.size("vector") == (shortest or 0)).withColumn("key", F.xxhash64("vector")))

    copy = F.row_number().over(Window.partitionBy("key", "vector").orderBy("vec_id"))
    units = durable(rows.select("key", "vector", "vec_id", copy.alias("copy")).filter(F.col("copy") <= neighbours + 1)
                    .groupBy("key", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                    .withColumn("uid", F.col("ids")[0]))
    queries = durable(rows.filter("asks").join(units, ["key", "vector"]).select(F.col("vec_id").alias("query_id"), "uid"))

    forest = _fit_forest(units, trees, leaves, sample_rows, seed)
    wanted = int(np.ceil(opened * sum(tree.leaves for tree in forest)))
    slices = max(1, -(-units.count() // (leaves * slice_rows)))

    def unit_length(column: pd.Series) -> np.ndarray:
        matrix = np.stack(column.to_numpy())
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def file_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                matrix = unit_length(frame.vector)
                for number, tree in enumerate(forest):
                    yield frame.assign(tree=number, leaf=tree.leaf_of(matrix))

    def open_leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                opened_leaves = [search_leaves(forest, query, wanted, sizes, neighbours + 1)
                                 for query in unit_length(frame.vector)]
                counts = [len(found) for found in opened_leaves]
                pairs = np.array([pair for found in opened_leaves for pair in found], np.int64).reshape(-1, 2)
                yield frame.loc[frame.index.repeat(counts)].assign(tree=pairs[:, 0], leaf=pairs[:, 1])

    def score(filed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if filed.empty or asked.empty:
            return pd.DataFrame({"query_uid": [], "uid": [], "score": []})
        filed = filed.sort_values("uid")
        candidates, uids, wanted_here = unit_length(filed.vector), filed.uid.to_numpy(), min(len(filed), neighbours + 1)
        found = []
        for start in range(0, len(asked), 1024):
            part = asked.iloc[start:start + 1024]
            exact = unit_length(part.vector) @ candidates.T
            scores = exact.round(12)
            last = np.partition(scores, len(filed) - wanted_here, axis=1)[:, len(filed) - wanted_here]
            # All that tie with the last one wanted compete for its place, and the smallest ids win as in the answer.
            query, candidate = np.nonzero(scores >= last[:, None])
            order = np.lexsort((candidate, -scores[query, candidate], query))
            query, candidate = query[order], candidate[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < wanted_here
            query, candidate = query[best], candidate[best]
            found.append(pd.DataFrame({"query_uid": part.uid.to_numpy()[query], "uid": uids[candidate],
                                       "score": exact[query, candidate]}))
        return pd.concat(found)

    vector = "uid long, vector array<double>, tree int, leaf long"
    filed = units.select("uid", "vector").mapInPandas(file_vectors, vector)
    sizes = [np.zeros(tree.leaves, np.int64) for tree in forest]
    for row in filed.groupBy("tree", "leaf").agg(F.count("*").alias("vectors")).collect():
        sizes[row.tree][row.leaf] = row.vectors
    filed = filed.withColumn("slice", F.pmod(F.xxhash64("uid"), F.lit(slices)))
    asked = units.join(queries.select("uid").distinct(), "uid").select("uid", "vector").mapInPandas(open_leaves, vector) \
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    place = ["tree", "leaf", "slice"]
    scored = filed.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(score, FOUND) \
        .groupBy("query_uid", "uid").agg(F.max("score").alias("score"))

    best = lambda key, to: Window.partitionBy(key).orderBy(F.desc(F.round("score", 12)), to)
    answers = scored.withColumn("place", F.row_number().over(best("query_uid", "uid"))) \
        .filter(F.col("place") <= neighbours + 1) \
        .join(units.select("uid", "ids"), "uid").select("query_uid", "score", F.explode("ids").alias("vec_id")) \
        .withColumn("place", F.row_number().over(best("query_uid", "vec_id"))).filter(F.col("place") <= neighbours + 1)
    return queries.join(durable(answers), F.col("uid") == F.col("query_uid")).filter("query_id != vec_id") \
        .withColumn("rank", F.row_number().over(best("query_id", "vec_id"))).filter(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every fiftieth vector among all vectors of the embeddings table."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
