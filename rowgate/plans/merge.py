"""Idempotent appends and keyed merges into stored tables.

* ``append_new_rows``: append only batch rows equal to no stored row (all
  columns, nulls equal), each distinct row once; a rerun appends nothing.
* ``merge_by_key``: replace every stored row of a key present in the batch by
  the batch's winner for that key, keep all other rows, and publish the changed
  parts of the table in one commit.
* ``merge_history``: merge new states into a table that keeps every version of a
  record with the time it held.
* ``reload_new_envelopes``: append reject-log envelopes whose identity
  (source, decoded payload, reason) is not already stored.

Rows chosen for appending are checkpointed before the write, so the returned
frame is exactly what was appended and does not re-read the grown table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.functions.json import decode_record, row_digest
from rowgate.session import shared_root
from rowgate.sinks.publish import Run, read_parts
from rowgate.sinks.tables import append, append_stamped, identity_key, read_table_at
from rowgate.sources.tables import AUDIT_SCHEMA


def append_new_rows(spark: SparkSession, batch: DataFrame, path: str, schema: str) -> DataFrame:
    """Append distinct batch rows not already stored at ``path``; return them.

    Rows are compared through a digest of all columns (nulls equal, texts
    exact; see ``row_digest``): the batch is deduplicated on it and
    anti-joined with the stored digests, so only 32 bytes per stored row
    cross the shuffle, however wide the stored rows are.
    """
    shared_root(spark)
    stored = read_table_at(spark, path, schema)
    cols = stored.columns
    rows = batch.select(*cols)
    fresh = rows.withColumn("__row", row_digest(rows, cols)).dropDuplicates(["__row"])
    seen = stored.select(row_digest(stored, cols).alias("__row")).distinct()
    new = fresh.join(seen, "__row", "left_anti").drop("__row").checkpoint()
    append(new, path)
    return new


def _in_parts(rows: DataFrame, part: Column) -> DataFrame:
    """``rows`` with their part's name, dealt out so that a part has few files and a large one several tasks."""
    return rows.withColumn("part", F.coalesce(part.cast("string"), F.lit("none"))).hint("rebalance", "part")


def key_part(keys: Sequence[str], n_parts: int = 64) -> Column:
    """One of ``n_parts`` parts for each key, for tables without a natural division such as a year."""
    return F.pmod(F.hash(*keys), F.lit(n_parts))


def start_keyed_table(spark: SparkSession, rows: DataFrame, root: str, table: str, part: Column) -> None:
    """Publish ``rows`` as the first version of a table that ``merge_by_key`` keeps up to date."""
    with Run(spark, root) as run:
        placed = _in_parts(rows, part)
        run.write_parts(table, placed, "part", [r[0] for r in placed.select("part").distinct().collect()])
        run.commit()


def merge_by_key(
    spark: SparkSession,
    batch: DataFrame,
    schema: str | StructType,
    root: str,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
    part: Column,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``table`` of the load group ``root`` and publish it in one commit; returns the table.

    ``part`` says from a row's keys which part of the table holds it, say its year or ``key_part``.  Only parts
    that hold a key of the batch are read and written anew, and the commit names the folders of all parts.
    Until the commit, and after a failure, readers (``read_parts``) see the version before.

    The batch row with the largest ``order`` values wins its key, found with a max over a struct, so a
    frequent key is combined inside each task.  It replaces the stored rows of its key; where the table
    itself holds the ``order`` columns, a stored row that is newer stays.
    """
    shared_root(spark)
    cols = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).names

    def newest(rows: DataFrame) -> DataFrame:
        best = F.max(F.struct(*[F.col(o).alias(f"o_{o}") for o in order], *[F.col(c).alias(f"v_{c}") for c in cols]))
        return rows.groupBy(*keys).agg(best.alias("w")).select(*[F.col(f"w.v_{c}").alias(c) for c in cols])

    winners = newest(batch).checkpoint()
    touched = [r[0] for r in _in_parts(winners, part).select("part").distinct().collect()]
    stored = read_parts(spark, root, table, schema, touched)
    if set(order) <= set(cols):
        merged = newest(stored.unionByName(winners))
    else:
        merged = stored.join(winners.select(*keys), list(keys), "left_anti").unionByName(winners)
    with Run(spark, root, on_step=on_step) as run:
        run.write_parts(table, _in_parts(merged, part), "part", touched)
        run.commit()
    return read_parts(spark, root, table, schema)


def merge_history(versions: DataFrame, states: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``versions`` (key, valid_from, valid_to, values) after the new ``states`` (key, valid_from, rank, values).

    At one instant a new state wins over a stored version, and the largest ``rank`` among new ones.
    A state equal to the one before it is dropped, and every ``valid_to`` is worked out anew, so late
    states take their place in the past and a repeated merge changes nothing.  Null values count as "".
    """
    texts = [F.coalesce(F.col(v), F.lit("")).alias(v) for v in values]
    old = versions.select(key, "valid_from", F.struct(F.lit(False).alias("new"), F.lit(None).cast("bigint").alias("rank"), *texts).alias("s"))
    new = states.select(key, "valid_from", F.struct(F.lit(True).alias("new"), F.col("rank").cast("bigint").alias("rank"), *texts).alias("s"))
    in_time = Window.partitionBy(key).orderBy("valid_from")
    state = F.struct(*values)
    return (old.unionByName(new).groupBy(key, "valid_from").agg(F.max("s").alias("s"))
            .select(key, "valid_from", *[F.col(f"s.{v}").alias(v) for v in values])
            .withColumn("before", F.lag(state).over(in_time)).filter(~F.col("before").eqNullSafe(state))
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select(key, "valid_from", "valid_to", *values))


def _identity(envelopes: DataFrame) -> list[Column]:
    return identity_key(F.col("source_file"), decode_record("raw_record"), F.col("error_reason"))


def reload_new_envelopes(spark: SparkSession, envelopes: DataFrame, audit_path: str) -> DataFrame:
    """Append envelopes whose identity no audit row has, one per identity; return them."""
    shared_root(spark)
    audit = read_table_at(spark, audit_path, AUDIT_SCHEMA)
    batch = envelopes.select("*", *_identity(envelopes)).dropDuplicates(["k_source", "k_record", "k_reason"])
    stored = audit.select(*_identity(audit)).distinct()
    cond = (batch["k_source"].eqNullSafe(stored["k_source"])
            & batch["k_record"].eqNullSafe(stored["k_record"])
            & batch["k_reason"].eqNullSafe(stored["k_reason"]))
    new = batch.join(stored, cond, "left_anti").select("source_file", "raw_record", "error_reason").checkpoint()
    if new.limit(1).count() > 0:
        append_stamped(spark, new, audit_path, "rejected_at", "timestamp", AUDIT_SCHEMA)
    return new
