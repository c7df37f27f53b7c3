"""Near-duplicate documents by SimHash, compared with bit planes.

A document's fingerprint has the majority bits of its shingles' 64-bit hashes.
Two fingerprints that differ in at most ``radius`` bits differ in at most
``radius`` bytes, so they agree in some choice of the other bytes. Each distinct
fingerprint is therefore dealt to one bucket per choice. A bucket holds only the
values its free bytes can take (65,536 for a radius of two), however many
documents are alike.

Inside the buckets, fingerprints are stored vertically: 64 of them form a block
with one word per bit. A fingerprint is compared with a whole block at a time;
carry-save counters add up the differing bits of all 64 lanes, and a block is
abandoned once every lane exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kedai.llm.common import durable, read_table
from kedai.llm.components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
COMPARISONS_AT_ONCE = 1 << 18
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, words_in_shingle: int) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(words_in_shingle, len(words))
    hashes = map(partial(xxh64_intdigest, seed=HASH_SEED),
                 map(b" ".join, zip(*(islice(words, k, None) for k in range(width)))))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    while (chunk := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)).size:
        ones += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprint_texts(documents: DataFrame, words_in_shingle: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py() or b"", words_in_shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").cast("binary")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with i < j < ends[i] whose fingerprints differ in at most ``radius`` bits."""
    size = len(prints)
    blocks = -(-size // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:size] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)

    index = np.arange(size)
    open_rows = index[ends > index + 1]
    first, last = (open_rows + 1) // 64, (ends[open_rows] - 1) // 64
    work = np.cumsum(last - first + 1)
    found = []
    start = 0
    while start < len(open_rows):
        done = work[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(work, done + COMPARISONS_AT_ONCE)))
        counts = (last - first + 1)[start:stop]
        row = np.repeat(open_rows[start:stop], counts)
        block = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) \
            + np.repeat(first[start:stop], counts)
        found.append(_compare(prints, planes, ends, row, block, radius))
        start = stop
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare(prints, planes, ends, row, block, radius):
    """Compare fingerprint ``row[k]`` with all lanes of ``block[k]``, for every k at once."""
    def lanes_from(position):
        """A word with the lanes at and after a position of the block set."""
        inside = np.clip(position, 0, 64)
        return np.where(inside < 64, FULL << np.minimum(inside, 63).astype(np.uint64), np.uint64(0))

    over = ~(lanes_from(row + 1 - block * 64) & ~lanes_from(ends[row] - block * 64))
    # Counters start so high that the carry out of the last one means "more than radius".
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    counters = [np.full(len(row), FULL if start >> k & 1 else np.uint64(0)) for k in range(width)]
    for bit in range(64):
        carry = planes[bit, block] ^ np.where(prints[row] >> np.uint64(bit) & np.uint64(1), FULL, np.uint64(0))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            live = over != FULL
            row, block, over = row[live], block[live], over[live]
            counters = [c[live] for c in counters]
    close = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, lane = np.nonzero(close)
    return row[pair], block[pair] * 64 + lane


def _forest(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same positions connected: each position with the smallest it reaches."""
    root = np.arange(size)
    while True:
        before = root.copy()
        smaller = np.minimum(root[left], root[right])
        for side in (left, right):
            np.minimum.at(root, root[side], smaller)
            np.minimum.at(root, side, smaller)
        root = root[root]
        if np.array_equal(root, before):
            linked = np.flatnonzero(root != np.arange(size))
            return linked, root[linked]


def find_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints that keep all those connected that differ in at most ``radius`` bits.

    ``fingerprints`` has one column of distinct longs. Returns ``high``, ``low``.
    """
    kept = np.array([sum(0xFF << 8 * b for b in range(8) if b not in free)
                     for free in combinations(range(8), min(radius, 7))], np.uint64)
    masks = F.array(*[F.lit(int(m)) for m in kept.view(np.int64)])

    def compare(choice: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        keys = prints & kept[choice]
        changes = np.flatnonzero((np.diff(choice) != 0) | (keys[1:] != keys[:-1])) + 1
        bounds = np.append(changes, len(prints))
        ends = np.repeat(bounds, np.diff(np.append(0, bounds)))
        i, j = close_pairs(prints, ends, radius)
        # A pair can share several buckets; it counts in the first only.
        apart = prints[i] ^ prints[j]
        earliest = np.full(len(i), -1)
        for k, mask in enumerate(kept):
            earliest[(earliest < 0) & (apart & mask == 0)] = k
        own = earliest == choice[i]
        i, j = _forest(i[own], j[own], len(prints))
        a, b = prints.view(np.int64)[i], prints.view(np.int64)[j]
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["high", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets arrive one after the other; the last one of a batch waits for its remaining rows."""
        choice, prints = np.empty(0, np.int32), np.empty(0, np.uint64)
        for batch in batches:
            choice = np.concatenate([choice, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            keys = prints & kept[choice]
            complete = np.flatnonzero((choice != choice[-1]) | (keys != keys[-1])) if len(prints) else ()
            if len(complete):
                cut = complete[-1] + 1
                yield compare(choice[:cut], prints[:cut])
                choice, prints = choice[cut:], prints[cut:]
        if len(prints):
            yield compare(choice, prints)

    return fingerprints.toDF("fingerprint").select("fingerprint", F.posexplode(masks).alias("choice", "mask")) \
        .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))) \
        .select("choice", "key", "fingerprint").repartition("choice", "key") \
        .sortWithinPartitions("choice", "key").select("choice", "fingerprint") \
        .mapInArrow(run, "high long, low long")


def near_duplicates(documents: DataFrame, words_in_shingle: int = 3, radius: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to.

    Texts are lower-cased (A-Z) and split at ASCII white space; shorter texts are
    one shingle, and null or blank texts have fingerprint zero. Documents are in
    one group when a chain of fingerprints, each within ``radius`` bits of the
    next, connects them. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of the
    group (null only if all ids of the group are null).
    """
    printed = durable(fingerprint_texts(documents, words_in_shingle, id_column, text_column))
    distinct = durable(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest_id")))
    roots = durable(connected_components(find_links(distinct.select("fingerprint"), radius)))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "smallest_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("smallest_id").alias("component_id"))
    groups = durable(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return printed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, words_in_shingle: int = 3, radius: int = 2, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all its columns."""
    first = near_duplicates(documents, words_in_shingle, radius, id_column, text_column) \
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first_id")).distinct()
    return documents.join(first, F.col(id_column).eqNullSafe(F.col("_first_id")), "left_semi")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
