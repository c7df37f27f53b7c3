"""Hard negatives against plain inner products, on small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from kedai.llm.hard_negatives import best_rows, exact_scores, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, slice string, score int"


def brute_force(rows, anchors, positives=5, negatives=5):
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(256 * x) for x in vector]
    found = set()
    for anchor in anchors & set(usable):
        label, own = usable[anchor]
        order = sorted((-sum(a * b for a, b in zip(own, vector)), vec_id, other)
                       for vec_id, (other, vector) in usable.items() if vec_id != anchor)
        for score, positive, _ in [row for row in order if row[2] == label][:positives]:
            fitting = [row for row in order if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score]
            found |= {(anchor, positive, rank, vec_id, -score, -other)
                      for rank, (other, vec_id, _) in enumerate(fitting[:negatives], 1)}
    return found


def test_scores_are_inner_products():
    rng = np.random.default_rng(5)
    for size, width in ((3, 8), (300, 13), (2 ** 25, 20)):
        anchors, rows = rng.integers(-size, size, (7, width)), rng.integers(-size, size, (50, width))
        assert (exact_scores(anchors, rows) == rows @ anchors.T).all()
    assert exact_scores(np.zeros((2, 3), int), np.zeros((0, 3), int)).shape == (0, 2)


def test_best_rows_prefer_upper_lines():
    scores = np.array([[1, 5], [4, 5], [4, 5], [9, 5]])
    column, line = best_rows(scores, np.array([[True, True]] * 3 + [[False, True]]), 2)
    assert list(zip(column, line)) == [(0, 1), (0, 2), (1, 0), (1, 1)]


def test_negatives_equal_plain_search(spark):
    # Made-up vectors, many of them alike so that scores tie, and rows that take no part.
    rng = np.random.default_rng(1)
    rows = [(n, int(rng.integers(3)), [float(x) for x in rng.integers(0, 3, 10) / 4], "x", 1) for n in range(120)]
    rows += [(200, None, [1.0] * 10, "x", 1), (201, 1, None, "x", 1), (202, 1, [math.nan] * 10, "x", 1),
             (203, 1, [1.0] * 9 + [None], "x", 1), (204, 1, [math.inf] * 10, "x", 1), (205, 2, [0.0] * 10, "x", 1),
             (None, 1, [1.0] * 10, "x", 1)]
    table = spark.createDataFrame(rows + rows[:3], SCHEMA)
    anchors = {n for n in range(210) if n % 10 == 0 or n > 199}
    is_anchor = (F.col("vec_id") % 10 == 0) | (F.col("vec_id") > 199)
    for sizes in ({}, {"slice_rows": 16, "block_anchors": 4}):
        got = hard_negatives(table, is_anchor, **sizes).collect()
        assert len(got) == len(set(got)) and {tuple(row) for row in got} == brute_force(rows, anchors)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") == 1).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert hard_negatives(one, F.col("vec_id") == 1).count() == 0
    assert hard_negatives(one, F.col("vec_id") == 2).count() == 0
