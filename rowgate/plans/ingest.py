"""End-to-end load jobs.

* ``ingest_strict``: validate raw records under the strict rules, then publish
  typed clean rows and stamped reject envelopes together (load group).
* ``ingest_lenient``: the same under the lenient rules, with source and
  targets taken from a configuration mapping, appending to plain tables and
  showing a preview of both sides.
* ``reload_rejects``: wrap reject-log rows and append them to the audit table.

Counts come from ``observe`` on the writes themselves, so reporting needs no
extra pass over the input.  Validation is a narrow projection, so no write
shuffles; the strict load writes both of its tables in a single pass.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.functions.json import record_json

from rowgate.operators.projection import typed_columns
from rowgate.operators.rejects import ENVELOPE_COLUMNS, reject_log_envelope
from rowgate.operators.validation import annotate
from rowgate.rules import RuleSet, cell_resolver, compile_checks
from rowgate.session import new_work_dir
from rowgate.sinks.publish import Run, latest_commit, read_published
from rowgate.sinks.tables import append, append_stamped, ensure_table
from rowgate.sources.tables import AUDIT_SCHEMA, REJECT_SCHEMA

COUNTS_SCHEMA = "rows_read BIGINT, rows_loaded BIGINT, rows_rejected BIGINT"


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def _counts_frame(spark: SparkSession, loaded: int, rejected: int) -> DataFrame:
    return spark.createDataFrame([(loaded + rejected, loaded, rejected)], COUNTS_SCHEMA)


def next_reject_id(spark: SparkSession, root: str) -> int:
    """The next free id of the group's reject table, as the newest commit has it.

    Stored rejects are scanned only when no load has numbered them yet.
    """
    told = latest_commit(spark, root)["next_ids"].get("rejects")
    if told is not None:
        return told
    top = read_published(spark, root, "rejects", REJECT_SCHEMA).agg(F.max("id")).first()[0]
    return 0 if top is None else int(top) + 1


def ingest_strict(
    spark: SparkSession,
    records: DataFrame,
    rule_set: RuleSet,
    root: str,
    clean_schema: str,
    payload_columns: Sequence[str],
    run_id: str | None = None,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Validate ``records`` and publish clean rows and rejects of this run together.

    ``records`` carry the raw cells under their header names and a
    ``source_file`` column.  The tables live in the load group at ``root``
    (tables ``clean`` and ``rejects``).  Each record is validated once: a
    single frame carries a valid row's typed columns or a reject's stamped
    envelope, and is written in one pass split by table.
    Any failure before the commit leaves both tables unchanged and
    propagates.  Returns one row of run counts, observed during the write.
    """
    annotated = annotate(records, rule_set, keep_parsed=True)
    refs = {c.rule.source_column: c.parsed_ref
            for c in compile_checks(rule_set, cell_resolver(records)) if c.parsed_ref is not None}
    ok = F.col("is_valid")
    clean_cols = typed_columns(records, rule_set, clean_schema, refs)
    clean_names = [f.name for f in StructType.fromDDL(clean_schema).fields]
    cells = {n: F.col(f"`{n}`") if n in records.columns else F.lit(None).cast("string")
             for n in payload_columns}
    base = next_reject_id(spark, root)
    rows = annotated.select(
        F.when(ok, F.lit("clean")).otherwise(F.lit("rejects")).alias("table"),
        *[F.when(ok, c).alias(name) for c, name in zip(clean_cols, clean_names)],
        F.when(~ok, F.lit(base).cast("bigint") + F.monotonically_increasing_id()).alias("id"),
        F.when(~ok, F.col("source_file")).alias("source_file"),
        F.when(~ok, record_json(cells, "empty")).alias("raw_record"),
        F.when(~ok, F.col("error_reason")).alias("error_reason"),
        F.when(~ok, F.current_timestamp().cast("timestamp_ntz")).alias("created_at"),
    )
    obs = Observation("strict_load")
    rows = rows.observe(obs, F.count_if(F.col("table") == "clean").alias("loaded"),
                        F.count_if(F.col("table") == "rejects").alias("rejected"), F.max("id").alias("last_id"))
    with Run(spark, root, run_id, on_step) as run:
        run.write_split(rows, "table", {"clean": clean_names, "rejects": StructType.fromDDL(REJECT_SCHEMA).names})
        counts = obs.get
        run.commit({"rejects": base if counts["last_id"] is None else int(counts["last_id"]) + 1})
    return _counts_frame(spark, int(counts["loaded"]), int(counts["rejected"]))


def resolve_config(config: Mapping, root: str | None = None) -> dict:
    """Resolve relative ``source``, ``clean_target`` and ``reject_target`` against ``root``."""
    base = root or config.get("root") or os.getcwd()
    out = dict(config)
    for key in ("source", "clean_target", "reject_target"):
        value = config[key]
        if "://" not in value and not os.path.isabs(value):
            value = os.path.abspath(os.path.join(base, value))
        out[key] = value
    return out


def ingest_lenient(
    spark: SparkSession,
    config: Mapping,
    rule_set: RuleSet,
    read_source: Callable[[SparkSession, str], DataFrame],
    clean_schema: str,
    payload_columns: Sequence[str],
    preview_rows: int = 5,
) -> DataFrame:
    """Load the configured source under ``rule_set`` into the configured tables.

    ``read_source(spark, path)`` returns the raw records; where they carry ``source_file``, each reject keeps
    the path of its own file, else that of the configured source.  Valid rows are appended to
    ``clean_target``, rejects (null and empty cells leave no key in the payload) to ``reject_target`` with ids
    and load time.  A preview of both sides is printed.  Returns one row of run counts.

    The source is read and judged once: both sides are written together, and the appends take them from there.
    """
    cfg = resolve_config(config)
    records = read_source(spark, cfg["source"])
    if "source_file" not in records.columns:
        records = records.withColumn("source_file", F.lit(cfg["source"]))
    refs = {c.rule.source_column: c.parsed_ref
            for c in compile_checks(rule_set, cell_resolver(records)) if c.parsed_ref is not None}
    clean_names = StructType.fromDDL(clean_schema).names
    cells = {n: F.col(f"`{n}`") if n in records.columns else F.lit(None).cast("string") for n in payload_columns}
    ok = F.col("is_valid")
    judged = annotate(records, rule_set, keep_parsed=True).select(
        "is_valid", *[F.when(ok, c).alias(n) for c, n in zip(typed_columns(records, rule_set, clean_schema, refs), clean_names)],
        *[F.when(~ok, c).alias(n) for n, c in (("source_file", F.col("source_file")), ("raw_record", record_json(cells, "drop")),
                                               ("error_reason", F.col("error_reason")))])
    path = new_work_dir(spark, "judged")
    judged.write.partitionBy("is_valid").parquet(path)
    sides = spark.read.schema(judged.schema).parquet(path)
    clean = sides.filter("is_valid").select(*clean_names)
    envelopes = sides.filter("NOT is_valid").select(*ENVELOPE_COLUMNS)
    clean.show(preview_rows)
    envelopes.show(preview_rows, truncate=False)
    clean, clean_obs = _counted(clean, "lenient_clean")
    envelopes, reject_obs = _counted(envelopes, "lenient_rejects")
    append(clean, cfg["clean_target"])
    append_stamped(spark, envelopes, cfg["reject_target"], "created_at", "timestamp_ntz", REJECT_SCHEMA)
    return _counts_frame(spark, int(clean_obs.get["n"]), int(reject_obs.get["n"]))


def reload_rejects(spark: SparkSession, log_rows: DataFrame, audit_path: str,
                   log_path: str = "log_file", payload_columns: Sequence[str] | None = None) -> DataFrame:
    """Append one audit row per reject-log row; returns the rows appended.

    The audit table is created when absent and its rows are kept.  An empty
    log appends nothing.
    """
    ensure_table(spark, audit_path, AUDIT_SCHEMA)
    envelopes = reject_log_envelope(log_rows, log_path=log_path, payload_columns=payload_columns)
    if envelopes.limit(1).count() == 0:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return append_stamped(spark, envelopes, audit_path, "rejected_at", "timestamp", AUDIT_SCHEMA)
