"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Every stage takes what the one before kept. The stages run on Spark one after
the other, each written to the shared checkpoint folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kedai.llm.common import durable, read_table
from kedai.llm.exact_dedup import drop_exact_copies
from kedai.llm.mixing import mix_documents
from kedai.llm.near_dedup import drop_near_duplicates
from kedai.llm.quality import keep_good
from kedai.llm.subwords import default_model, encode_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, fitted on the labels table, rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mix_documents(docs, copy_column="copy")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into piece ids, each copy of a document in its own way."""
    return encode_documents(docs, default_model(), copy_column="copy")


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_by_source),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = durable(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
