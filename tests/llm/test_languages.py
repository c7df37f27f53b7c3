"""Language detection on made-up texts, and the labelling against a search through all labels."""

import itertools
import os

import numpy as np
import pytest

from kedai.llm.common import read_table
from kedai.llm.languages import best_labels, detect_languages, document_languages, train_languages

SCHEMA = "doc_id long, text string, lang string, spans int"
ENGLISH = "the weather this morning was rather wet and the streets were empty"
GERMAN = "das Wetter heute Morgen war ziemlich nass und die Straßen waren leer"
RUSSIAN = "погода сегодня утром была довольно сырой и улицы были пусты"


def test_labels_are_best():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 3)) * 2
    labels, start = best_labels(scores, lengths, 1.5), 0
    worth = lambda part, chosen: sum(part[n, label] for n, label in enumerate(chosen)) \
        - 1.5 * sum(a != b for a, b in zip(chosen, chosen[1:]))
    for length in lengths:
        part = scores[start:start + length]
        best = max(worth(part, chosen) for chosen in itertools.product(range(3), repeat=int(length)))
        assert worth(part, labels[start:start + length].tolist()) == pytest.approx(best)
        start += length


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text, lang, 1) for n in range(40) for text, lang in [((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"))[n % 3]]]
    return train_languages(spark.createDataFrame(rows + [(50, None, "en", 1), (51, GERMAN, None, 1)], SCHEMA))


def test_spans_of_mixed_text(spark, model):
    mixed = f"  {ENGLISH}.\n{GERMAN}! {RUSSIAN} "
    texts = [mixed, ENGLISH.upper(), None, "", "12 !? \n", "ελληνικά", "x" * 100_000, f"{GERMAN} " * 40_000]
    rows = spark.createDataFrame([(n, text, None, 1) for n, text in enumerate(texts)], SCHEMA)
    got = {row.doc_id: row for row in detect_languages(rows, model).collect()}
    assert [(mixed[s.start:s.end], s.lang) for s in got[0].spans] == [
        (f"{ENGLISH}.", "en"), (f"{GERMAN}!", "de"), (RUSSIAN, "ru")]
    assert got[1].lang_pred == "en" and got[1].score == 1
    assert all((got[n].lang_pred, got[n].score, got[n].spans) == ("und", 0, []) for n in (2, 3, 4))
    assert got[5].lang_pred in model.languages and got[6].lang_pred in ("de", "en")
    assert got[7].lang_pred == "de" and len(got[7].spans) == 1


def test_without_examples(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_languages(empty)
    assert detect_languages(empty, model).count() == 0
    assert detect_languages(spark.createDataFrame([(1, ENGLISH, None, 1)], SCHEMA), model).first().lang_pred == "und"


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    rows = got.filter("held_out AND lang IS NOT NULL AND lang_pred != 'und'").select("lang", "lang_pred").collect()
    assert len(rows) > 100 and sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)
