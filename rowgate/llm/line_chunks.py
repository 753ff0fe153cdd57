"""Removal of passages of several lines that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from rowgate.llm.staging import staged, unwrapped, wrapped


def line_chunks(text: str) -> list[tuple[bytes, int, int]]:
    """(digest, start, end) of each two neighbouring lines with a word, in bytes of UTF-8.

    A line goes with the blank lines after it, the first one also with those before it, so the
    lines tile the text: a chunk starts where its first line does and ends where the line after it
    starts.  The 128-bit digest covers the two lines and what is between them.
    """
    data = text.encode("utf-8", "replace")
    lines, at = [], 0
    for line in data.split(b"\n"):
        if line.strip():
            lines.append((at, at + len(line)))
        at += len(line) + 1
    borders = [0, *[start for start, _ in lines[1:]], len(data)]
    return [(xxhash.xxh3_128_digest(data[lines[k][0]:lines[k + 1][1]]), borders[k], borders[k + 2])
            for k in range(len(lines) - 1)]


def without_chunks(text: str, earlier: set[bytes]) -> tuple[str, int, int]:
    """The text without the chunks that are in ``earlier`` or stood before in the text itself.

    Also returns how many passages and characters went.  A chunk that overlaps its own first
    occurrence, as among three equal lines, is no repeat of it.
    """
    first, gone = {}, []
    for digest, start, end in line_chunks(text):
        if digest in earlier or first.setdefault(digest, end) <= start:
            if gone and start <= gone[-1][1]:
                gone[-1][1] = end
            else:
                gone.append([start, end])
    if not gone:
        return text, 0, 0
    data, kept, at = text.encode("utf-8", "replace"), [], 0
    for start, end in gone:
        kept.append(data[at:start])
        at = end
    left = b"".join([*kept, data[at:]]).decode()
    return left, len(gone), len(text) - len(left)


def without_repeated_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents as struct ``row`` with ``text`` after removal, ``removed_chunks`` and ``removed_chars``.

    Every two neighbouring lines are looked up in the whole corpus, so a passage of two lines or more
    that occurs again goes from its first line to its last, wherever it stands.  The first occurrence
    in reading order stays, and the first occurrence of a line is never removed.  ``removed_chunks``
    counts the stretches that went.  Only digests are grouped over the corpus, combined before they
    are shuffled.

    A null text stays null; texts of one line stay as they are; repeated rows lose what an earlier
    one has; ids and other columns play no part; an empty table stays empty.
    """
    row = StructField("row", StructType([f for f in docs.schema]))
    cut_schema = StructType([row, StructField("row_id", LongType()), StructField("digests", ArrayType(BinaryType()))])
    left_schema = StructType([row, StructField("text", StringType()), StructField("removed_chunks", LongType()),
                              StructField("removed_chars", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [list({digest for digest, _, _ in line_chunks(text.as_py() or "")})
                       for text in batch.column("row").field(text_column)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("row_id"),
                                              pa.array(digests, pa.list_(pa.binary()))], cut_schema.names)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [(None, 0, 0) if text is None else without_chunks(text, set(earlier or ()))
                    for text, earlier in zip(batch.column("row").field(text_column).to_pylist(),
                                             batch.column("earlier").to_pylist())]
            texts, chunks, chars = zip(*left) if left else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(chunks, pa.int64()),
                                              pa.array(chars, pa.int64())], left_schema.names)

    chunked = staged(wrapped(docs).mapInArrow(cut, cut_schema), "line-chunks")
    digests = chunked.select("row_id", F.explode("digests").alias("digest"))
    repeated = (digests.groupBy("digest").agg(F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"))
                .filter("first_row < last_row").select("digest", "first_row"))
    found = staged(digests.join(repeated, "digest").filter("row_id != first_row").select("row_id", "digest"),
                   "repeated-chunks", narrow=True)
    earlier = found.groupBy("row_id").agg(F.collect_list("digest").alias("earlier"))
    return chunked.select("row", "row_id").join(earlier, "row_id", "left").select("row", "earlier").mapInArrow(remove, left_schema)


def deduplicated_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with their own columns and the text that is left; those left without a word go."""
    left = without_repeated_lines(docs, text_column).filter("removed_chunks = 0 OR text RLIKE '[^ \\t\\n\\r\\f]'")
    names = docs.columns
    return unwrapped(left, **{text_column: F.col("text")}).select(*[f"`{n}`" for n in names])
