"""Ids for the rows of a stream's micro-batches, without gaps between tasks or batches.

A batch first writes its rows with a task number and a place in that task.  The largest place of each
task then gives every task a range of ids of its own, and the next free id is recorded with the batch.
So ids are only used up by rows, and neither a task's rows nor the number of batches has a limit of
its own below 64 bits.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.sinks.tables import path_exists

TASK_BITS = 33  # monotonically_increasing_id holds the task above, the row's place below


def first_free_id(spark: SparkSession, target: str, batch_id: int) -> int:
    """The id after all those of earlier batches; 0 for the first batch."""
    for earlier in range(batch_id - 1, -1, -1):
        path = f"{target}/_next_id/batch={earlier}"
        if path_exists(spark, path):
            return spark.read.schema("next_id bigint").parquet(path).first()[0]
    return 0


def number_rows(spark: SparkSession, written: str, schema: StructType, target: str, batch_id: int, out: str,
                id_column: str = "id") -> None:
    """Write the rows that this batch put into ``written`` to ``out``, with the batch's own ids.

    ``id_column`` holds the monotonically_increasing_id under which a row was written.  One number
    for each task that wrote rows comes to the driver.  A repeated batch starts from the same id.
    """
    rows = spark.read.schema(schema).parquet(written)
    task = F.shiftright(F.col(id_column), TASK_BITS)
    place = F.col(id_column).bitwiseAND(F.lit((1 << TASK_BITS) - 1))
    sizes = sorted(tuple(r) for r in rows.groupBy(task.alias("task")).agg(F.max(place) + 1).collect())
    starts = list(accumulate((n for _, n in sizes), initial=first_free_id(spark, target, batch_id)))
    spark.createDataFrame([(starts[-1],)], "next_id bigint").write.mode("overwrite").parquet(
        f"{target}/_next_id/batch={batch_id}")
    ranges = spark.createDataFrame([(t, s) for (t, _), s in zip(sizes, starts)], "task bigint, first bigint")
    (rows.withColumn("task", task).join(F.broadcast(ranges), "task")
     .withColumn(id_column, F.col("first") + place).select(*schema.names).write.mode("overwrite").parquet(out))
