"""Passages that stand in a corpus more than once, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.range_hash import range_hashes
from rowgate.llm.staging import staged

_GEAR = np.random.default_rng(7).integers(0, 2 ** 16, 256, np.uint16)


def chunk_ends(data: np.ndarray, one_in: int = 16, apart: int = 12) -> np.ndarray:
    """Where chunks end, by a gear hash over the last 16 bytes.

    A place qualifies when the hash's upper bits are 0, and ends a chunk unless another qualified
    less than ``apart`` bytes before, so an insertion moves only the borders beside it.  Chunks
    average about 30 bytes and never end inside a character.
    """
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8):
        earlier = gear[:-shift] << np.uint16(shift)
        gear[shift:] += earlier
    starts_char = np.append((data[1:] & 0xC0) != 0x80, True)
    places = np.flatnonzero((gear < 2 ** 16 // one_in) & starts_char) + 1
    places = places[np.diff(places, prepend=-apart) >= apart]
    return np.append(places[places < len(data)], len(data)) if len(data) else places[:0]


def _runs(marked: np.ndarray, bounds: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(low, high) of each run of marked chunks that has at least ``least`` characters, high exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return [(low, high) for low, high in edges.reshape(-1, 2).tolist() if bounds[high] - bounds[low] >= least]


def passages(first_rows: np.ndarray, again: np.ndarray, row_id: int, bounds: np.ndarray,
             least: int) -> list[tuple[int, int, int, bool]]:
    """(start, end, first row, kept) of the repeated passages of one text.

    ``first_rows`` has, for each chunk, the first row that holds it, or -1 if it occurs once, and
    ``again`` whether it stood earlier in this text.  Chunks that stood earlier, in this row or
    another, make passages of their own when they adjoin for ``least`` characters; a shorter repeat
    stays part of the passage around it, which is first seen here.
    """
    found = []
    earlier = np.zeros(len(first_rows), bool)
    for low, high in _runs((first_rows >= 0) & (again | (first_rows != row_id)), bounds, least):
        earlier[low:high] = True
        rows, where = np.unique(first_rows[low:high], return_inverse=True)
        chars = np.bincount(where, np.diff(bounds[low:high + 1]))
        found.append((int(bounds[low]), int(bounds[high]), int(rows[chars.argmax()]), False))
    found += [(int(bounds[low]), int(bounds[high]), row_id, True)
              for low, high in _runs((first_rows >= 0) & ~earlier, bounds, least)]
    return sorted(found)


def repeated_passages(docs: DataFrame, least_chars: int = 100, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Stretches of at least ``least_chars`` characters that stand in the corpus more than once.

    Texts are cut where their content says, chunks are grouped by digest over the whole corpus, and
    adjoining repeated chunks make passages.  Returns ``doc_id``, ``start`` and ``end`` (code
    points), ``kept``, false where all chunks of the passage stood earlier, and ``first_doc_id``, the
    document itself or the one in which most of the passage stood first.  The first occurrence of a
    chunk is always kept, so removing all others leaves each passage once.

    Repeats inside one document count like those in others.  Up to a chunk at each end of a passage
    may be missed, and a text that repeats a few characters over and over may be a single chunk.
    Null and short texts have no passages; repeated rows and rows with a null or the same id are
    documents of their own; other columns are not read.
    """
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, again, all_ends = [], [], []
            for text in batch.column("text").to_pylist():
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                ends = chunk_ends(data)
                digests.append(range_hashes(data, np.concatenate([[0], ends[:-1]]).astype(int)[:len(ends)], ends).view(np.int64))
                again.append(np.ones(len(ends), bool))
                again[-1][np.unique(digests[-1], return_index=True)[1]] = False
                chars = np.cumsum((data & 0xC0) != 0x80)
                all_ends.append(chars[ends - 1] if len(ends) else ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_id"), pa.array(digests, pa.list_(pa.int64())),
                 pa.array(again, pa.list_(pa.bool_())), pa.array(all_ends, pa.list_(pa.int32()))],
                ["doc_id", "row_id", "digests", "again", "ends"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for row_id, again, ends, places, firsts in zip(*(batch.column(n) for n in ("row_id", "again", "ends", "places", "firsts"))):
                bounds = np.append(0, ends.values.to_numpy())
                first_rows = np.full(len(bounds) - 1, -1)
                first_rows[places.values.to_numpy()] = firsts.values.to_numpy()
                spans.append([dict(zip(("start", "end", "first_row", "kept"), s))
                              for s in passages(first_rows, again.values.to_numpy(zero_copy_only=False), row_id.as_py(),
                                                bounds, least_chars)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_id"), pa.array(spans, arrow_spans)],
                                             ["doc_id", "row_id", "spans"])

    arrow_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_row", pa.int64()), ("kept", pa.bool_())]))
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row_id"),
                         F.col(text_column).cast("string").alias("text"))
    chunked = staged(narrow.mapInArrow(chunk, "doc_id long, row_id long, digests array<long>, again array<boolean>, ends array<int>"), "chunks")
    digests = chunked.select("row_id", F.explode("digests").alias("digest"))
    shared = (digests.groupBy("digest").agg(F.min("row_id").alias("first_row"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "first_row"))
    places = chunked.select("row_id", F.posexplode("digests").alias("place", "digest"))
    # Both lists are collected from the same rows in the same order.
    found = places.join(shared, "digest").groupBy("row_id").agg(
        F.collect_list("place").alias("places"), F.collect_list("first_row").alias("firsts"))
    joined = chunked.select("row_id", "doc_id", "again", "ends").join(found, "row_id").mapInArrow(
        join_up, "doc_id long, row_id long, spans array<struct<start:long,end:long,first_row:long,kept:boolean>>")
    spans = staged(joined.select("doc_id", "row_id", F.explode("spans").alias("s")).select("doc_id", "row_id", "s.*"), "passages")
    firsts = chunked.select(F.col("row_id").alias("first_row"), F.col("doc_id").alias("first_doc_id"))
    return spans.join(firsts, "first_row").select("doc_id", "start", "end", "first_doc_id", "kept")
