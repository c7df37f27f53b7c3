"""Languages of texts that may mix several, as spans of words.

A word's script narrows down the languages it can belong to. Within these, a model of
letter triples scores the word, and the Viterbi algorithm labels all words of a text
so that the sum of their scores, less a penalty for every change of language, is as high as
possible. Letters are scored as arrays, and texts are labelled side by side, one
word of each at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.common import read_table
from kedai.llm.quality import in_held_out

UNKNOWN = "und"
# First and last code points of scripts that only some languages use; all other letters count as Latin.
SCRIPTS = {
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Indic": ((0x0900, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)),
}
# Letter triples are counted in so many buckets, by their hash.
BUCKETS = 1 << 18
MOST_CHARACTERS = 2_000_000
COUNTS = "lang string, place long, seen long"
SPANS = "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (a blank for anything else), the script's number and whether it is white space.

    Scripts count from 2, Latin is 1, and 0 means no letter.
    """
    letters, scripts = np.full(0x32400, ord(" "), np.uint32), np.zeros(0x32400, np.uint8)
    for code in range(len(letters)):
        if chr(code).isalpha():
            lower = chr(code).lower()
            letters[code] = ord(lower) if len(lower) == 1 else code
            scripts[code] = 1
    for number, ranges in enumerate(SCRIPTS.values(), 2):
        for first, last in ranges:
            scripts[first:last + 1] *= number
    spaces = np.array([chr(code).isspace() for code in range(len(letters))])
    return letters, scripts, spaces


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character: the bucket of the triple around it, its script, and whether a word starts there.

    Letters beside the one in the middle count as a blank where a word ends.
    """
    letters, scripts, spaces = character_tables()
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), len(letters) - 1)
    around = np.pad(letters[codes], 1, constant_values=ord(" "))
    # Three odd factors of 32 bits; the upper bits of the sum are well mixed.
    mixed = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA77) + around[2:] * np.uint32(0xC2B2AE3D)
    blank = spaces[codes]
    return mixed >> np.uint32(14), scripts[codes], ~blank & np.concatenate([[True], blank[:-1]])


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded size, cut at white space."""
    start = 0
    while start < len(text):
        gap = re.compile(r"\s").search(text, start + MOST_CHARACTERS)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


@dataclass(frozen=True)
class LanguageModel:
    """Log-chances of letter triples (bucket by language), and the languages found with each script."""

    languages: list[str]
    chances: np.ndarray
    allowed: np.ndarray
    penalty: float = 12.0

    def score_words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A score per word and language, at most 0, and the number of letters per word."""
        scores, sizes = [np.empty((0, len(self.languages)), np.float32)], [np.empty(0, np.int64)]
        for piece in _pieces(text):
            buckets, scripts, begins = letter_triples(piece)
            starts = np.flatnonzero(begins)
            if len(starts):
                known = self.chances[buckets]
                known[scripts == 0] = 0
                total = np.add.reduceat(known, starts)
                total[~self.allowed[np.maximum.reduceat(scripts, starts)]] = -np.inf
                scores.append(total - total.max(axis=1, keepdims=True))
                sizes.append(np.add.reduceat((scripts > 0).astype(np.int64), starts))
        return np.concatenate(scores), np.concatenate(sizes)

    def label(self, texts: list[str]) -> Iterator[tuple[str, float, list[tuple[int, int, str]]]]:
        """Main language, its share of the letters, and the spans of every text."""
        lengths = np.array([len(text.split()) for text in texts], np.int64)
        scores, letters = self.score_words("\n".join(texts))
        labels, start = best_labels(scores, lengths, self.penalty), 0
        for text, length in zip(texts, lengths):
            own = labels[start:start + length]
            shares = np.bincount(own, letters[start:start + length], len(self.languages))
            start += length
            if shares.any():
                best = int(shares.argmax())
                yield self.languages[best], float(shares[best] / shares.sum()), self._spans(text, own)
            else:
                yield UNKNOWN, 0.0, []

    def _spans(self, text: str, labels: np.ndarray) -> list[tuple[int, int, str]]:
        """Spans [start, end) of equally labelled words, in code points."""
        changes = np.flatnonzero(np.diff(labels))
        if not len(changes):
            return [(len(text) - len(text.lstrip()), len(text.rstrip()), self.languages[labels[0]])]
        places = [match.span() for match in re.finditer(r"\S+", text)]
        return [(places[a][0], places[b][1], self.languages[labels[a]])
                for a, b in zip([0, *changes + 1], [*changes, len(labels) - 1])]


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word of many texts; ``scores`` has a line per word, text after text."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    # How many texts have a word at every position.
    reached = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    own = np.arange(scores.shape[1], dtype=np.int16)
    before = np.empty(scores.shape, np.int16)
    total = np.zeros((len(lengths), len(own)))
    for at, texts in enumerate(reached):
        words, sums = starts[:texts] + at, total[:texts]
        best = sums.argmax(axis=1)
        changed = sums[np.arange(texts), best][:, None] - penalty
        before[words] = np.where(sums >= changed, own, best[:, None])
        total[:texts] = np.maximum(sums, changed) + scores[words]
    labels = np.empty(len(scores), np.int16)
    last = total.argmax(axis=1)
    for at in range(len(reached) - 1, -1, -1):
        words = starts[:reached[at]] + at
        labels[words] = last[:reached[at]]
        last[:reached[at]] = before[words, labels[words]]
    return labels


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Neighbouring texts, together about as long as one piece."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= MOST_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _count_triples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letters by language and bucket; those by script follow after the last bucket."""
    for frame in frames:
        for lang, texts in frame.groupby("_lang")["_text"]:
            counts = np.zeros(BUCKETS + len(SCRIPTS) + 2, np.int64)
            for group in _groups(texts.fillna("").to_list()):
                for piece in _pieces("\n".join(group)):
                    buckets, scripts, _ = letter_triples(piece)
                    counts[:BUCKETS] += np.bincount(buckets[scripts > 0], minlength=BUCKETS)
                    counts[BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS) + 2)
            places = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "place": places, "seen": counts[places]})


def train_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                    most_rows: int = 20_000, smoothing: float = 0.5, least_share: float = 0.01) -> LanguageModel:
    """Learn from at most ``most_rows`` documents with a language, those with the smallest hashes of their id.

    The held-out quarter is never used. A language can use a script if at least
    ``least_share`` of its letters do; in a script that none uses, all can.
    Without any document, the model knows no language.
    """
    chosen = documents.filter(~in_held_out(id_column)).filter(F.col(lang_column).isNotNull()) \
        .select(F.col(id_column).alias("_id"), F.col(lang_column).cast("string").alias("_lang")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(most_rows)
    rows = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("_text")) \
        .join(F.broadcast(chosen), F.col(id_column) == F.col("_id")).select("_lang", "_text") \
        .mapInPandas(_count_triples, COUNTS).groupBy("lang", "place").agg(F.sum("seen").alias("seen")).toPandas()
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 2, len(languages)))
    counts[rows["place"].to_numpy(np.int64), np.searchsorted(languages, rows["lang"])] = rows["seen"]
    triples, scripts = counts[:BUCKETS] + smoothing, counts[BUCKETS:]
    scripts[0] = 0
    allowed = (scripts > 0) & (scripts >= least_share * scripts.sum(axis=0))
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         allowed | ~allowed.any(axis=1, keepdims=True))


def detect_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` its share of them, and
    ``spans`` has the code points [start, end) and language of every stretch. A null text and one
    without letters are ``und``, with score 0 and no spans; so is every text if the model
    knows no language. Columns with these three names are replaced.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        groups = _groups(texts.fillna("").to_list())
        found = [row for group in groups for row in model.label(group)] if model.languages else [(UNKNOWN, 0.0, [])] * len(texts)
        return pd.DataFrame({"lang_pred": [lang for lang, _, _ in found], "score": [score for _, score, _ in found],
                             "spans": [[dict(zip(("start", "end", "lang"), span)) for span in spans] for _, _, spans in found]})

    predicted = documents.drop("lang_pred", "score", "spans") \
        .withColumn("_found", F.pandas_udf(predict, SPANS)(F.col(text_column).cast("string")))
    return predicted.select("*", "_found.*").drop("_found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``spans``."""
    documents = read_table(spark, folder, "documents")
    return detect_languages(documents.select("doc_id", "text"), train_languages(documents)) \
        .select("doc_id", in_held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")
