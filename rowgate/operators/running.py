"""Running totals over groups of any size, without one task for a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.session import shared_root


def with_running_total(rows: DataFrame, groups: Sequence[str], order: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` up to and including this row, in its group, by ascending ``order``.

    Rows are dealt out by ranges of (groups, order), so a large group is spread over many tasks.  Each range
    sums its own rows, and one number for each range and group carries the total over to the next.  Rows
    must be distinct in groups and order; sum repeated ones first.
    """
    shared_root(rows.sparkSession)
    # Kept as written: a range that is worked out anew after a lost executor might otherwise get other borders.
    ranged = rows.repartitionByRange(*groups, order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("range", *groups).agg(F.sum(amount).alias("total"))
               .withColumn("carried", F.coalesce(F.sum("total").over(before), F.lit(0))).drop("total"))
    within = Window.partitionBy("range", *groups).orderBy(order)
    return (ranged.join(carried, ["range", *groups])
            .withColumn(name, F.col("carried") + F.sum(amount).over(within)).drop("range", "carried"))
