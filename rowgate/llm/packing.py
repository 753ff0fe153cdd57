"""Packing of tokenised documents into training sequences of one fixed length.

Pieces are packed by combinations: every way to fill the window with up to three (binned) lengths
is a column of a small non-negative least-squares problem whose right side is the histogram of the
piece lengths.  The rounded solution says how often each combination is used; what is left is
packed greedily.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.tokens import encoder

BINS = 128


@lru_cache(maxsize=4)
def combinations(bins: int) -> np.ndarray:
    """One column for each multiset of at most three bin sizes that sums to ``bins``."""
    found = {(bins,)} | {(a, bins - a) for a in range(1, bins // 2 + 1)}
    found |= {(a, b, bins - a - b) for a in range(1, bins // 3 + 1)
              for b in range(a, (bins - a) // 2 + 1)}
    columns = np.zeros((bins + 1, len(found)), np.float64)
    for k, sizes in enumerate(sorted(found, key=lambda s: (len(s), s))):
        np.add.at(columns[:, k], list(sizes), 1)
    return columns


def repeat_counts(histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination, by accelerated projected gradients.

    Long pieces weigh more, so that what the solution leaves over is short and easy to place.
    """
    bins = len(histogram) - 1
    weight = np.sqrt(np.arange(bins + 1) / bins)[:, None]
    a, b = combinations(bins) * weight, histogram * weight[:, 0]
    step = 1 / np.linalg.norm(a, 2) ** 2
    x = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - step * (a.T @ (a @ ahead - b)))
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        x, ahead = new, new + (last - 1) / t * (new - x)
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each piece of 1 to ``window`` tokens.

    Offsets of a sequence have no gaps and no sequence is longer than ``window``.
    """
    bins = min(BINS, window)
    binned = -(-lengths * bins // window)
    waiting = [np.flatnonzero(binned == q)[::-1].tolist() for q in range(bins + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []

    def put(piece: int, k: int) -> None:
        sequence[piece], offset[piece] = k, window - free[k]
        free[k] -= int(lengths[piece])

    counts = np.rint(repeat_counts(np.array([len(w) for w in waiting], np.float64))).astype(int)
    columns = combinations(bins)
    for c in np.flatnonzero(counts):
        sizes = [(int(q), int(columns[q, c])) for q in np.flatnonzero(columns[:, c])]
        for _ in range(min(counts[c], *(len(waiting[q]) // n for q, n in sizes), counts[c])):
            free.append(window)
            for q, n in sizes:
                for _ in range(n):
                    put(waiting[q].pop(), len(free) - 1)

    # The rest, longest first, each into the fullest sequence that still has room for it.
    room: list[list[int]] = [[] for _ in range(window + 1)]
    has_room = 0
    for k, left in enumerate(free):
        room[left].append(k)
        has_room |= 1 << left
    rest = np.array([p for w in waiting for p in w], np.int64)
    for piece in rest[np.argsort(-lengths[rest], kind="stable")].tolist():
        fitting = has_room >> int(lengths[piece])
        if fitting:
            left = (fitting & -fitting).bit_length() - 1 + int(lengths[piece])
            k = room[left].pop()
            has_room ^= 0 if room[left] else 1 << left
        else:
            k = len(free)
            free.append(window)
        put(piece, k)
        room[free[k]].append(k)
        has_room |= 1 << free[k]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text",
                   block_tokens: int = 8_000_000) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``window`` tokens.

    Returns one row for each piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit).  Documents longer than the window are cut into full
    windows and a rest.  Each task packs its own rows in blocks of about ``block_tokens``, so no
    token crosses the network and memory stays bounded however large a partition or a text is;
    each block leaves at most a few sequences partly filled.

    A null or empty text is a document of the end id alone.  Null, repeated and tied ids are kept
    row by row; other columns are not read; an empty table gives an empty result.
    """
    pieces = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("ids", pa.binary())])

    def packed(block: list[tuple], base: int) -> tuple[Iterator[pa.RecordBatch], int]:
        doc, start, total, ids = zip(*block)
        lengths = np.array([len(i) // 4 for i in ids])
        sequence, offset = pack_lengths(lengths, window)
        columns = [doc, start, lengths, total, sequence + base, offset, ids]
        table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, pieces)], schema=pieces)
        return table.to_batches(max_chunksize=2000), base + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        tokens = encoder(tokenizer, end_id)
        block, held = [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for doc, ids in zip(doc_ids, tokens.encode(batch.column(1).to_pylist())):
                for start in range(0, len(ids), 4 * window):
                    block.append((doc, start // 4, len(ids) // 4, ids[start:start + 4 * window]))
                    held += len(block[-1][3]) // 4
                    if held >= block_tokens:
                        out, base = packed(block, base)
                        yield from out
                        block, held = [], 0
        if block:
            yield from packed(block, base)[0]

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                         F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, "
                                   "sequence_id long, offset long, ids binary")
