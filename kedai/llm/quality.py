"""Text quality scores from an additive model over counts of characters, words and repeats."""

from __future__ import annotations

from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.additive_model import AdditiveModel, fit_additive
from kedai.llm.common import read_table

# Groups of characters whose share of a text is a feature.
CHARACTER_GROUPS = (b"%*$&#@^~=+", b"!?", b"|<>{}[]\\", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"\n")
ACCEPTED = 0.7


def text_features(text: bytes) -> list[float]:
    """Features of one UTF-8 text: sizes, character shares, and how much words and lines repeat."""
    words, lines = text.split(), text.split(b"\n")
    size, count = max(1, len(text)), max(1, len(words))
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        float(np.log1p(len(text))), len(text) / count, len(set(words)) / count,
        sum(map(eq, words, islice(words, 1, None))) / count, len(set(lines)) / len(lines),
        *(float(bytes_seen[list(group)].sum()) / size for group in CHARACTER_GROUPS),
    ]


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(text or b"") for text in texts]).reshape(len(texts), -1)


def in_held_out(id_column: str) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def train_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", most_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on at most ``most_rows`` labelled documents outside the held-out quarter.

    The rows are those with the smallest hashes of their id. Null labels and
    labels without a document are ignored.
    """
    chosen = labels.filter(~in_held_out(id_column)).filter(F.col(label_column).isNotNull()) \
        .select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_label")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(most_rows)

    def measure(frames):
        for frame in frames:
            yield pd.DataFrame({"label": frame["_label"], "features": list(_features(frame["_text"]))})

    rows = documents.select(F.col(id_column), F.col(text_column).cast("string").cast("binary").alias("_text")) \
        .join(F.broadcast(chosen), F.col(id_column) == F.col("_id")).select("_label", "_text") \
        .mapInPandas(measure, "label double, features array<double>").collect()
    width = len(text_features(b""))
    return fit_additive(np.array([row.features for row in rows]).reshape(-1, width), np.array([row.label for row in rows]))


def quality_score(model: AdditiveModel, text_column: str = "text") -> Column:
    """The chance, from 0 to 1, that a text is good; null and empty texts are scored as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(_features(texts)))

    return score(F.col(text_column).cast("string").cast("binary"))


def keep_good(documents: DataFrame, labels: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents whose score reaches the accepted one, with all their columns."""
    model = train_quality(documents, labels, text_column=text_column, **options)
    return documents.filter(quality_score(model, text_column) >= ACCEPTED)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.7)."""
    documents = read_table(spark, folder, "documents")
    model = train_quality(documents, read_table(spark, folder, "labels"))
    return documents.select("doc_id", in_held_out("doc_id").alias("held_out"), quality_score(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
