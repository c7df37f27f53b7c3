"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A word starts as single characters. An agenda holds every pair of neighbours
that forms a piece of the vocabulary, best score first; the best pair is merged
and its new neighbours are added. With dropout, each candidate merge may be skipped.
A hash of the seed, the document, its copy and the word's position in it decides,
so every occurrence of a word is segmented on its own, and in the same way on
every rerun.

Which pieces follow from which skips depends on the word alone and is remembered:
a word's states form a tree with one branch per merge that can be skipped next.

Texts are not normalised. Characters outside the vocabulary become byte pieces,
so decoding returns exactly the text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Container, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.common import read_table

SPACE_MARK = "▁"
CHUNK = re.compile(r" *[^ \n]+|\n| +")
KNOWN_STATES = 3_000_000
KNOWN_PIECES = 20_000_000
SHORT = 32
# A state's first piece and their number, first branch and their number, the state before, and the merge skipped since.
START, SIZE, BRANCH, OPEN, BEFORE, SKIP = range(6)
FIELDS = 6
NEVER = 1 << 40


class Vocabulary:
    """Pieces of a merge-type SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.ids, self.ranks, self.byte_ids, self.bytes_of = {}, {}, [0] * 256, []
        for number in range(model.vocab_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = number
                self.bytes_of.append(bytes([value]))
            elif model.is_control(number) or model.is_unknown(number):
                self.bytes_of.append(b"")
            else:
                text = piece.replace(SPACE_MARK, " ")
                self.ids[text], self.ranks[text] = number, int(-model.get_score(number))
                self.bytes_of.append(text.encode())
        if any("\n" in text or " " in text.lstrip(" ") for text in self.ids):
            raise ValueError("the vocabulary has pieces that cross word limits")


class Encoder(dict):
    """Encodes texts with one vocabulary, dropout rate and seed.

    As a dictionary, it gives the first state of every short word. A state is a
    segmentation after some skips, with the merges that can still be skipped:
    where in the word each of them happens, and the state that skipping it leads to.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int):
        super().__init__()
        self.vocabulary, self.seed = vocabulary, seed
        self.log_kept = -math.inf if dropout >= 1 else math.log1p(-dropout)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.states, self.branches, self.places, self.pieces = array("i"), array("i"), bytearray(), array("i")

    def _gaps(self, places: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
        """How many merges every place makes before it skips one, for the ``turn``-th time."""
        if not self.log_kept:
            return np.full(len(places), NEVER)
        mixed = places + np.asarray(turn, np.uint64) * np.uint64(0xD1B54A32D192ED03)
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        share = ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(11)).astype(np.float64) + 1
        return (np.log(share * 2.0 ** -53) / self.log_kept).astype(np.int64)

    def _merge_short(self, symbols: list[str], agenda: list[int]) -> list[int]:
        """Merge in place until the agenda is empty, and tell where each merge happened.

        The agenda is a plain list with the rank of every pair of neighbours, which is fastest for words.
        """
        find, places = self.vocabulary.ranks.get, []
        while agenda and (best := min(agenda)) != NEVER:
            at = agenda.index(best)
            places.append(at)
            symbols[at] = merged = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = find(merged + symbols[at + 1], NEVER)
            if at:
                agenda[at - 1] = find(symbols[at - 1] + merged, NEVER)
        return places

    def _merge_long(self, symbols: list[str], skipped: Container[int]) -> list[str]:
        """Merge with the agenda as a heap, so that time stays in proportion for texts without spaces.

        Merges are numbered from 1 as they come up; those in ``skipped`` are skipped.
        """
        size, number = len(symbols), 0
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            if (rank := self.vocabulary.ranks.get(pair, NEVER)) != NEVER:
                heappush(agenda, (rank, left, pair))

        for at in range(size - 1):
            propose(at, at + 1)
        while agenda:
            _, at, pair = heappop(agenda)
            right = after[at]
            if not symbols[at] or right >= size or symbols[at] + symbols[right] != pair:
                continue
            number += 1
            if number in skipped:
                continue
            symbols[at], symbols[right] = pair, ""
            after[at] = following = after[right]
            if following < size:
                before[following] = at
                propose(at, following)
            if before[at] >= 0:
                propose(before[at], at)
        return [symbol for symbol in symbols if symbol]

    def _add_state(self, pieces: list[str], places: list[int], before: int = -1, skip: int = 0) -> int:
        start, state = len(self.pieces), len(self.states) // FIELDS
        numbers = [*map(self.vocabulary.ids.get, pieces)]
        if None in numbers:
            numbers = [part for number, piece in zip(numbers, pieces) for part in (
                [number] if number is not None else [self.vocabulary.byte_ids[b] for b in piece.encode()])]
        self.pieces.extend(numbers)
        self.states.extend((start, len(numbers), len(self.branches), len(places), before, skip))
        self.branches.extend([-1] * len(places))
        self.places += bytes(places)
        return state

    def __missing__(self, chunk: str) -> int:
        """The first state of a new word; -1 for a long one, whose states would hardly come up again."""
        if len(chunk) > SHORT:
            return -1
        symbols, find = list(chunk), self.vocabulary.ranks.get
        places = self._merge_short(symbols, [find(a + b, NEVER) for a, b in zip(symbols, symbols[1:])])
        self[chunk] = state = self._add_state(symbols, places)
        return state

    def _skip_next(self, chunk: str, state: int, gap: int) -> int:
        """The state of a word that makes ``gap`` more merges and skips the one after them.

        The merges up to there are known, so they are repeated without an agenda.
        """
        at = self.states[state * FIELDS + BRANCH] + gap
        if self.branches[at] < 0:
            self.branches[at] = self._add_state(*self._resume(chunk, state, gap), state,
                                                self.states[state * FIELDS + SKIP] + gap + 1)
        return self.branches[at]

    def _resume(self, chunk: str, state: int, gap: int) -> tuple[list[str], list[int]]:
        """Pieces, and places of the merges that came up after the skipped one."""
        made = []
        while state >= 0:
            _, _, start, _, earlier, skip = self.states[state * FIELDS:(state + 1) * FIELDS]
            made.append(self.places[start:start + gap + 1])
            gap = skip - self.states[earlier * FIELDS + SKIP] - 1
            state = earlier
        symbols, skipped = list(chunk), []
        for places in reversed(made):
            last = places.pop()
            for at in places:
                symbols[at] += symbols.pop(at + 1)
                if skipped:
                    # A merge changes the pairs on both sides, which may then come up again.
                    skipped = [pair - (pair > at) for pair in skipped if abs(pair - at) > 1]
            skipped.append(last)
        find = self.vocabulary.ranks.get
        agenda = [find(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        for pair in skipped:
            agenda[pair] = NEVER
        return symbols, self._merge_short(symbols, agenda)

    def _encode_long(self, chunk: str, place: np.uint64) -> int:
        # Every character brings up at most three merges.
        turns = np.arange(3 * len(chunk))
        skips = np.cumsum(np.minimum(self._gaps(np.full(len(turns), place), turns), len(turns)) + 1)
        return self._add_state(self._merge_long(list(chunk), set(skips.tolist())), [])

    def encode_all(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of every text; its key (an unsigned 64-bit number) and the word's position decide on skips."""
        if len(self.states) > KNOWN_STATES * FIELDS or len(self.pieces) > KNOWN_PIECES:
            self._forget()
        split = [CHUNK.findall(f" {text}" if text else "") for text in texts]
        chunks, counts = list(chain.from_iterable(split)), np.array([*map(len, split)], np.int64)
        ends = np.cumsum(counts)
        position = (np.arange(len(chunks)) - np.repeat(ends - counts, counts)).astype(np.uint64)
        places = np.repeat(keys, counts) + position * np.uint64(0x9E3779B97F4A7C15)

        states = np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))
        for at in np.flatnonzero(states < 0).tolist():
            states[at] = self._encode_long(chunks[at], places[at])
        active, turn = np.arange(len(chunks)), 0
        while len(active):
            gaps, here = self._gaps(places[active], turn), states[active]
            skips = gaps < np.frombuffer(self.states, np.int32)[here * FIELDS + OPEN]
            active, gaps, here = active[skips], gaps[skips], here[skips]
            if len(active):
                following = np.frombuffer(self.branches, np.int32)[
                    np.frombuffer(self.states, np.int32)[here * FIELDS + BRANCH] + gaps]
                for at in np.flatnonzero(following < 0).tolist():
                    following[at] = self._skip_next(chunks[active[at]], int(here[at]), int(gaps[at]))
                states[active] = following
            turn += 1

        if not chunks:
            return [np.zeros(0, np.int32) for _ in texts]
        known = np.frombuffer(self.states, np.int32)
        sizes = known[states * FIELDS + SIZE].astype(np.int64)
        until = np.cumsum(sizes)
        moved = np.repeat(known[states * FIELDS + START] - (until - sizes), sizes)
        pieces = np.frombuffer(self.pieces, np.int32)[moved + np.arange(len(moved))]
        return np.split(pieces, np.append(0, until)[ends[:-1]])

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_all([text], np.array([key], np.uint64))[0]


@lru_cache(maxsize=1)
def _shared_encoder(model_file: str, dropout: float, seed: int) -> list[Encoder]:
    """A place for the encoder that the tasks of one Python process share, with the words it knows."""
    return []


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of a sequence of piece ids."""
    return b"".join(map(vocabulary.bytes_of.__getitem__, ids.tolist()))[1:].decode()


def encode_documents(documents: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 7,
                     id_column: str = "doc_id", text_column: str = "text", copy_column: str | None = None) -> DataFrame:
    """Piece ids of every text: ``doc_id``, ``n_pieces``, ``piece_ids`` and ``lossless``.

    ``lossless`` tells whether decoding the ids gave back exactly the text. A
    null text is empty and has no pieces. One row per input row. Copies of a
    document are segmented differently if ``copy_column`` numbers them, else
    alike. The model file is read here and sent to the executors.
    """
    vocabulary = Vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _shared_encoder(model_file, dropout, seed)
        encoder = shared[0] if shared else Encoder(vocabulary, dropout, seed)
        shared[:] = [encoder]
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                texts = [text or "" for text in part.column(1).to_pylist()]
                encoded = encoder.encode_all(texts, part.column(2).to_numpy().view(np.uint64))
                ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded))),
                     pa.array([decode(vocabulary, ids) == text for ids, text in zip(encoded, texts)])],
                    ["doc_id", "n_pieces", "piece_ids", "lossless"])

    copy = F.lit(1) if copy_column is None else F.col(copy_column).cast("int")
    return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"),
                            F.xxhash64(F.col(id_column), copy, F.lit(seed))) \
        .toDF("doc_id", "text", "key") \
        .mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, lossless boolean")


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the whole documents table."""
    return encode_documents(read_table(spark, folder, "documents"), default_model())
