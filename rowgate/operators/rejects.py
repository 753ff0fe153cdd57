"""Reject envelopes: what is stored about a record that failed validation.

An envelope is ``(source_file, raw_record, error_reason)``: where the record
came from, the record itself as a JSON object, and why it failed.  The stored
form adds a unique id and a load time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json import record_json

ENVELOPE_COLUMNS = ("source_file", "raw_record", "error_reason")

# The names in the header of the log that a row came from, where a scan gives them.
LOG_COLUMNS = "log_columns"

# Defaults for envelope fields absent from the input.
ENVELOPE_DEFAULTS = {"source_file": None, "raw_record": "{}", "error_reason": "Unknown error"}


def reject_envelope(
    annotated: DataFrame,
    payload_columns: Sequence[str],
    source: Column | str = "source_file",
    null_cells: str = "empty",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Envelopes of the rejected rows of an annotated frame.

    The payload is the untrimmed raw cells, keyed by column name; how null
    and empty cells are written depends on ``null_cells`` (see record_json).
    """
    src = F.col(source) if isinstance(source, str) else source
    cells = {n: F.col(f"`{n}`") if n in annotated.columns else F.lit(None).cast("string")
             for n in payload_columns}
    return annotated.filter(~F.col("is_valid")).select(
        *[F.col(k) for k in keep],
        src.alias("source_file"),
        record_json(cells, null_cells).alias("raw_record"),
        F.col("error_reason"),
    )


def reject_log_envelope(
    log_rows: DataFrame,
    log_path: Column | str | None = None,
    payload_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Envelopes of reject-log rows: the whole log row becomes the payload.

    Null cells become "" everywhere.  A log without a source_file column takes
    the log's own path (``log_path``); one without error_reason gets "".
    Where ``log_columns`` tells which columns a row's log had, that holds for each row, and columns that the
    log lacks leave no key in the payload.
    """
    path_name = log_path if isinstance(log_path, str) else None
    if payload_columns is None:
        payload_columns = [c for c in log_rows.columns if c not in (path_name, LOG_COLUMNS)]
    present = set(log_rows.columns)
    by_row = LOG_COLUMNS in present
    if "source_file" in present:
        source = F.coalesce(F.col("source_file"), F.lit(""))
        if by_row and log_path is not None:
            source = F.when(F.array_contains(LOG_COLUMNS, "source_file"), source).otherwise(
                F.col(log_path) if isinstance(log_path, str) else log_path)
    elif log_path is not None:
        source = F.col(log_path) if isinstance(log_path, str) else log_path
    else:
        source = F.lit("")
    reason = F.coalesce(F.col("error_reason"), F.lit("")) if "error_reason" in present else F.lit("")
    cells = {n: F.col(f"`{n}`") for n in payload_columns if n in present}
    if by_row:
        payload = F.to_json(F.struct(*[F.when(F.array_contains(LOG_COLUMNS, n), F.coalesce(c, F.lit(""))).alias(n)
                                       for n, c in cells.items()]))
    else:
        payload = record_json(cells, "empty")
    return log_rows.select(
        source.alias("source_file"),
        payload.alias("raw_record"),
        reason.alias("error_reason"),
    )


def reject_defaults(envelopes: DataFrame) -> DataFrame:
    """Fill absent envelope columns with their defaults; present nulls stay null."""
    cols = []
    for name in ENVELOPE_COLUMNS:
        if name in envelopes.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(ENVELOPE_DEFAULTS[name]).cast("string").alias(name))
    return envelopes.select(*cols)


def stamp_audit_columns(
    envelopes: DataFrame,
    id_base: Column | int | None = None,
    time_column: str = "created_at",
    time_type: str = "timestamp_ntz",
) -> DataFrame:
    """Add a unique ``id`` and the load time.

    Ids are ``id_base`` plus monotonically_increasing_id, so they are unique
    within the write without any shuffle or single-task numbering; with
    ``id_base`` above the table's largest id they stay apart from every stored
    id.  The load time is one value for the whole statement.
    """
    if id_base is None:
        id_base = 0
    base = F.lit(id_base) if isinstance(id_base, int) else id_base
    return envelopes.select(
        (base.cast("bigint") + F.monotonically_increasing_id()).alias("id"),
        *[F.col(c) for c in envelopes.columns],
        F.current_timestamp().cast(time_type).alias(time_column),
    )
