"""Continuous loads of landed CSV files of any described dataset, each read by its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowgate.plans.feeds import load_feeds
from rowgate.sinks.publish import is_committed

LANDED_SCHEMA = "file_id BIGINT, dataset STRING, source_file STRING, landed_at TIMESTAMP, content STRING"


def feed_stream(spark: SparkSession, landing: str, rules: DataFrame, root: str, checkpoint: str,
                available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load the landed files that arrive as rows in the Parquet folder ``landing`` into the load group ``root``.

    Every micro-batch is one run of ``plans.feeds.load_feeds``, published in one commit under an id made of the
    stream's own id and the batch's number.  A batch that is repeated after a restart is skipped if its run was
    committed and loaded anew if not, so each record is handled exactly once wherever the job stopped.  No
    header stops the stream: a lacking field is blank and an undescribed column is ignored.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"{stream}-{batch_id}"
        if not is_committed(spark, root, run_id):
            load_feeds(spark, batch, rules, root, run_id=run_id)

    writer = reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
