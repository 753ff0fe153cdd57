"""Records of landed CSV files whose whole text is held in a row.

Every file is read by its own header, and a broken record does not take the records after it along:

* a quoted cell may hold commas, line ends and doubled quotes; cells are otherwise kept as written;
* an empty line is no record; the first record is the header; a byte-order mark before it is dropped;
* a record with more or fewer cells than the header is malformed;
* a quote that never closes ends its record at the end of the line it stands on.  A quote that is followed
  by text closes a cell if text stands before it too, and the record then runs on to its line end; after a
  comma or a line end it opens a cell, so the quote before it never closed.  Both records are malformed.

Reading takes one pass in the tasks that hold the files, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.sources.csv import scanned_file

HEADER, RECORD = "header", "record"
TOO_FEW, TOO_MANY, BROKEN = "too_few_cells", "too_many_cells", "broken_quoting"
UNDESCRIBED = "undescribed_dataset"

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL = rf'(?:{_QUOTED}|[^",\n]*+)'
_WHOLE_RECORD = re.compile(rf"({_CELL}(?:,{_CELL})*+)\r?(?:\n|\Z)")
_CELLS = re.compile(rf",({_CELL})")
_QUOTED_CELL = re.compile(_QUOTED)
_BARE_CELL = re.compile(r"[^,\n]*+")

_BATCH_RECORDS = 20_000


def _line_end(text: str, at: int) -> int:
    end = text.find("\n", at)
    return len(text) if end < 0 else end + 1


def _broken_end(text: str, start: int) -> int:
    """Where the record with broken quoting that begins at ``start`` ends."""
    at = start
    while True:
        quoted = _QUOTED_CELL.match(text, at)
        if quoted:
            end = quoted.end()
            if text[end:end + 1] not in ("", ",", "\r", "\n"):
                before = text[at + 1:end].rstrip('"')[-1:]
                if before in ("", ",", "\n"):
                    return _line_end(text, at)
                end = _BARE_CELL.match(text, end).end()
        elif text[at:at + 1] == '"':
            return _line_end(text, at)
        else:
            end = _BARE_CELL.match(text, at).end()
        if text[end:end + 1] != ",":
            return _line_end(text, end)
        at = end + 1


def split_records(text: str) -> Iterator[tuple[int, str, list[str] | None]]:
    """(line number, raw text, cells) of each record; cells are None where the quoting is broken."""
    at, line = (1 if text.startswith("\ufeff") else 0), 1
    while at < len(text):
        whole = _WHOLE_RECORD.match(text, at)
        end = whole.end() if whole else _broken_end(text, at)
        raw = text[at:end]
        if whole:
            body = whole.group(1).removesuffix("\r")
            if '"' not in body:
                cells = body.split(",")
            else:
                cells = [c[1:-1].replace('""', '"') if c[:1] == '"' else c for c in _CELLS.findall("," + body)]
            if body:
                yield line, raw, cells
        else:
            yield line, raw, None
        line += raw.count("\n")
        at = end


def whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The files under ``path`` as ``source_file`` and ``content``, their whole text; a file may have up to 2 GB."""
    return (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
            .select(scanned_file().alias("source_file"), F.col("value").alias("content")))


def landed_records(files: DataFrame, keep: Sequence[str], wanted: Column | None = None,
                   with_names: bool = False) -> DataFrame:
    """The headers, records and malformed records of files whose text is in ``content``.

    Returns the columns ``keep`` of the file and ``kind`` (header, record or what is wrong), ``line_no``,
    ``cells`` and ``raw_text`` (of malformed records only).  A header's cells are its names.  A record's
    cells follow its file's header or, where ``wanted`` gives names for the file, those names: a name that
    the header lacks gives null.  Where ``wanted`` is null for a file, its records count as malformed, so
    that their text is kept.  A null or empty text gives a header without names; every file has one header.
    """
    chosen = F.array().cast("array<string>") if wanted is None else wanted
    rows = files.select(*keep, F.col("content"), chosen.alias("wanted"))
    schema = rows.select(*keep).schema
    by_header = wanted is None
    found_columns = ["kind", "line_no", "cells", "raw_text", *(["names"] if with_names else [])]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.string(), pa.list_(pa.string())]

        def batch_of(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
            row, *columns = [pa.array(list(c), t) for c, t in zip(zip(*found), types)][:len(found_columns) + 1]
            kept = batch.select(list(keep)).take(row)
            return pa.RecordBatch.from_arrays([*kept.columns, *columns], [*keep, *found_columns])

        for batch in batches:
            found: list[tuple] = []
            for row in range(batch.num_rows):
                text, names = batch.column("content")[row].as_py(), batch.column("wanted")[row].as_py()
                header = places = None
                for line, raw, cells in split_records(text or ""):
                    if header is None and cells is not None:
                        header = cells
                        places = None if by_header or names is None else [
                            header.index(n) if n in header else None for n in names]
                        found.append((row, HEADER, line, cells, None, cells))
                        continue
                    if cells is None:
                        kind = BROKEN
                    elif len(cells) != len(header):
                        kind = TOO_FEW if len(cells) < len(header) else TOO_MANY
                    else:
                        kind = UNDESCRIBED if names is None else RECORD
                    if kind == RECORD:
                        found.append((row, kind, line, cells if places is None else
                                      [None if p is None else cells[p] for p in places], None, header))
                    else:
                        found.append((row, kind, line, cells, raw, header))
                    if len(found) >= _BATCH_RECORDS:
                        yield batch_of(batch, found)
                        found = []
                if header is None:
                    found.append((row, HEADER, None, [], None, []))
            if found:
                yield batch_of(batch, found)

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return rows.mapInArrow(read, f"{out}, kind string, line_no bigint, cells array<string>, raw_text string"
                                 + (", names array<string>" if with_names else ""))
