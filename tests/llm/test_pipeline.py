"""The corpus pipeline over a small made-up corpus, stage by stage."""

import random

import pytest

import corpus_pipeline
from kedai.llm.common import durable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"
LABELS = "doc_id long, quality int, toxic int"


def prose(seed, words=2_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(words))


LONG = prose(1)
TEXTS = {0: None, 1: "", 2: LONG, 3: LONG.upper(), 4: LONG + " end", 5: prose(5), 6: prose(6), 7: "short text", 8: prose(8, 30_000)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, copies, a repeated row and a column that the mix also wants to add; all labels are good."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, None, "a" if n % 2 else None, None, "own") for n, text in TEXTS.items()]
    spark.createDataFrame(rows + rows[5:6], SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(n, 1, None) for n in range(40)], LABELS).write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_every_stage_decides_on_what_the_one_before_kept(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = set(docs.columns)
    for name, stage in corpus_pipeline.STAGES:
        docs = durable(stage(spark, docs, folder))
        kept[name] = sorted(row.doc_id for row in docs.select("doc_id").collect())
        assert name == "encode" or set(docs.columns) == columns
    assert set(kept["quality"]) == set(TEXTS)
    assert set(kept["exact copies"]) == {1, 3, 4, 5, 6, 7, 8}
    assert len({3, 4} & set(kept["near copies"])) == 1 and {5, 6, 7, 8} <= set(kept["near copies"])
    assert set(kept["mix"]) <= set(kept["near copies"]) and kept["encode"] == kept["mix"]
    assert docs.filter("NOT lossless").count() == 0 and docs.count() > 0


def test_bad_documents_go(spark, folder):
    # Made-up junk against made-up prose, with labels for both.
    junk = lambda n: "%$# " * (50 + n)
    rows = [(n, junk(n) if n % 2 else prose(n, 200), None, "a", None, None) for n in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/judged/documents.parquet")
    spark.createDataFrame([(n, 1 - n % 2, 0) for n in range(200)], LABELS).write.parquet(f"{folder}/judged/labels.parquet")
    from kedai.llm.quality import keep_good

    labels = spark.read.parquet(f"{folder}/judged/labels.parquet")
    assert {row.doc_id for row in keep_good(docs, labels).collect()} == set(range(0, 200, 2))


def test_no_documents(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
