"""Continuous loads with Structured Streaming.

Files are picked up as they land in a folder.  Progress lives in the
streaming checkpoint, and every micro-batch writes its outputs under
``batch=<id>`` folders with overwrite, so a batch replayed after a restart
replaces its earlier partial output instead of adding to it: together these
give exactly-once results across stops and restarts.

* ``ingest_stream``: validate landed movie files and write clean rows,
  reject envelopes and a per-record outcome log, in one pass per batch.
* ``reload_rejects_stream``: wrap landed reject-log rows as audit rows.
* ``reject_counts_hourly_stream``: counts of strict rejections per landing
  hour and message, added up over the batches; a late file counts in its own hour.

What is streamed are the files' paths: each file is then read by its own
header, so a file with missing, added or reordered columns is handled and
the stream goes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowgate.functions.json import record_json
from rowgate.operators.projection import typed_columns
from rowgate.operators.rejects import LOG_COLUMNS, reject_log_envelope, stamp_audit_columns
from rowgate.operators.validation import annotate
from rowgate.rules import RuleSet, cell_resolver, compile_checks
from rowgate.sinks.publish import _fs
from rowgate.sources.csv import as_written, read_by_header
from rowgate.streaming.numbering import number_rows


def _file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the paths of the files that land in ``landing``; their contents are not read here."""
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
              .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select("path")


def _landed(batch: DataFrame, columns: Sequence[str], names_column: str | None = None) -> DataFrame:
    """The records of a micro-batch's CSV files, each read by its own header; a column that a file lacks is null.

    The paths of one batch's files come to the driver, which has just listed them.
    """
    files = [as_written(r.path) for r in batch.collect()]
    return read_by_header(batch.sparkSession, files, columns, names_column=names_column)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    landing: str,
    columns: Sequence[str],
    rule_set: RuleSet,
    target: str,
    checkpoint: str,
    clean_schema: str,
    payload_columns: Sequence[str],
    key: str = "row_id",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Validate landed movie files continuously into the tables clean, rejects and outcomes.

    Each micro-batch is validated once and written in one pass: every record
    gives its clean row or stamped reject envelope, plus an outcome row, and
    the rows are written partitioned by table under ``batch=<id>``.  Rejects
    then get their ids (see ``streaming.numbering``).  Read a
    table back with ``read_stream_table``.
    """
    stream = _file_stream(spark, landing, max_files_per_trigger)
    clean_fields = StructType.fromDDL(clean_schema).fields

    def load(batch: DataFrame, batch_id: int) -> None:
        records = _landed(batch, columns).withColumnRenamed("file_path", "source_file")
        annotated = annotate(records, rule_set, keep_parsed=True)
        refs = {c.rule.source_column: c.parsed_ref
                for c in compile_checks(rule_set, cell_resolver(records)) if c.parsed_ref is not None}
        ok = F.col("is_valid")
        cells = {n: F.col(f"`{n}`") if n in records.columns else F.lit(None).cast("string")
                 for n in payload_columns}
        clean = typed_columns(records, rule_set, clean_schema, refs)

        def none(type_name):
            return F.lit(None).cast(type_name)

        loaded_or_rejected = F.struct(
            F.when(ok, F.lit("clean")).otherwise(F.lit("unnumbered")).alias("table"),
            *[F.when(ok, c).alias(f.name) for c, f in zip(clean, clean_fields)],
            F.when(~ok, F.monotonically_increasing_id()).alias("id"),
            F.when(~ok, F.col("source_file")).alias("source_file"),
            F.when(~ok, record_json(cells, "empty")).alias("raw_record"),
            F.when(~ok, F.col("error_reason")).alias("error_reason"),
            F.when(~ok, F.current_timestamp().cast("timestamp_ntz")).alias("created_at"),
            none("bigint").alias(key), none("string").alias("outcome"))
        outcome = F.struct(
            F.lit("outcomes").alias("table"),
            *[none(f.dataType.simpleString()).alias(f.name) for f in clean_fields],
            none("bigint").alias("id"), none("string").alias("source_file"),
            none("string").alias("raw_record"), F.col("error_reason").alias("error_reason"),
            none("timestamp_ntz").alias("created_at"), F.col(key).cast("bigint").alias(key),
            F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"))
        rows = annotated.select(F.inline(F.array(loaded_or_rejected, outcome)))
        out = f"{target}/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("table").parquet(out)
        fs, written = _fs(spark, f"{out}/table=unnumbered")
        if fs.exists(written):
            number_rows(spark, written.toString(), rows.drop("table").schema, target, batch_id,
                        f"{out}/table=rejects")
            fs.delete(written, True)

    return _start(stream, load, checkpoint, available_now)


STREAM_TABLE_COLUMNS = {
    "rejects": ["id", "source_file", "raw_record", "error_reason", "created_at"],
    "outcomes": ["row_id", "outcome", "error_reason"],
}


def read_stream_table(spark: SparkSession, target: str, table: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One table (clean, rejects or outcomes) written by ``ingest_stream``, over all batches.

    ``columns`` defaults to the table's own columns; pass the clean schema's
    names for ``clean``.
    """
    df = spark.read.parquet(target).filter(F.col("table") == F.lit(table))
    return df.select(*(columns or STREAM_TABLE_COLUMNS[table]))


def reload_rejects_stream(
    spark: SparkSession,
    landing: str,
    columns: Sequence[str],
    audit_target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one audit row per landed reject-log row, continuously."""
    stream = _file_stream(spark, landing, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        envelopes = reject_log_envelope(_landed(batch, columns, LOG_COLUMNS), log_path="file_path",
                                        payload_columns=list(columns))
        stamped = stamp_audit_columns(envelopes, time_column="rejected_at", time_type="timestamp")
        fs, written = _fs(spark, f"{audit_target}/_written/batch={batch_id}")
        stamped.write.mode("overwrite").parquet(written.toString())
        number_rows(spark, written.toString(), stamped.schema, audit_target, batch_id,
                    f"{audit_target}/batch={batch_id}")
        fs.delete(written, True)

    return _start(stream, load, checkpoint, available_now)


def reject_counts_hourly_stream(
    spark: SparkSession,
    landing: str,
    columns: Sequence[str],
    rule_set: RuleSet,
    time_column: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Counts of rejected records by landing hour and message, one folder of counts for each batch.

    ``running_counts`` adds them up.  A batch that is repeated after a restart replaces its own counts.
    """
    stream = _file_stream(spark, landing, max_files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        (annotate(_landed(batch, columns), rule_set).filter(~F.col("is_valid"))
         .select(F.date_trunc("hour", F.col(time_column).cast("timestamp")).alias("window_start"),
                 F.explode(F.array_distinct("reasons")).alias("reason"))
         .groupBy("window_start", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
         .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))

    return _start(stream, count, checkpoint, available_now)


def running_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts of ``reject_counts_hourly_stream`` over all batches so far; late files count in their own hour."""
    return read_batches(spark, target).groupBy("window_start", "reason").agg(F.sum("n_rows").alias("n_rows"))


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """Rows of every batch folder under ``target``."""
    return spark.read.parquet(target).drop("batch")
