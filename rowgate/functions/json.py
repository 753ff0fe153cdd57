"""JSON encoding of raw records.

Reject tables keep the offending record as a JSON object keyed by its header
names, so a record can be inspected or replayed later.  Decoding gives a
``map<string,string>``, which compares independent of key order and spacing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_MAP_TYPE = "map<string,string>"


def record_json(cells: Mapping[str, Column], null_cells: str = "keep") -> Column:
    """Encode named cells as one JSON object.

    ``null_cells``: ``keep`` writes a null cell as JSON null, ``empty`` as "",
    ``drop`` leaves no key for a null or empty cell.
    """
    if null_cells == "empty":
        fields = [F.coalesce(c, F.lit("")).alias(k) for k, c in cells.items()]
    elif null_cells == "drop":
        fields = [F.when(c != F.lit(""), c).alias(k) for k, c in cells.items()]
    elif null_cells == "keep":
        fields = [c.alias(k) for k, c in cells.items()]
    else:
        raise ValueError(null_cells)
    opts = {"ignoreNullFields": "true" if null_cells == "drop" else "false"}
    return F.to_json(F.struct(*fields), opts)


def columns_json(names: Sequence[str], null_cells: str = "keep") -> Column:
    """Encode columns of the current frame, keyed by their own names."""
    return record_json({n: F.col(f"`{n}`") for n in names}, null_cells)


def decode_record(c: Column | str) -> Column:
    """JSON object text as ``map<string,string>``; null for null or malformed text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(col, RECORD_MAP_TYPE)


def text_digest(c: Column | str) -> Column:
    """SHA-256 of a text as 32 bytes; null for null.

    Grouping or joining on the digest instead of the text keeps the shuffle at
    32 bytes per key however long the text is; two different texts sharing a
    digest is astronomically unlikely, so equality of digests stands for
    equality of texts.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.unhex(F.sha2(col, 256))


def cells_digest(cells: Sequence[Column]) -> Column:
    """SHA-256 of several cells together (null and empty kept apart), as 32 bytes.

    The cells are encoded as one JSON array, which is unambiguous whatever
    the cells hold, and then digested as in ``text_digest``.
    """
    return text_digest(F.to_json(F.array(*cells)))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Digest of a row's ``columns``, equal exactly when the rows are equal as SQL DISTINCT sees them.

    Nulls equal nulls, texts compare exactly, and floating-point zeros are
    normalised (-0.0 equals 0.0) before the columns are encoded as one JSON
    object and digested.
    """
    types = dict(df.dtypes)

    def normal(c: str) -> Column:
        col = F.col(f"`{c}`")
        return (col + F.lit(0.0)).alias(c) if types.get(c) in ("double", "float") else col.alias(c)

    return text_digest(F.to_json(F.struct(*[normal(c) for c in columns])))
