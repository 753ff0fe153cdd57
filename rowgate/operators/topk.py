"""Exact top-k per group without sorting a hot group in one task.

A window partitioned by the group key sends every row of a group to one
task; when one group holds a third of all rows that task sorts a third of the
data.  Here rows are first ranked within (group, salt) buckets, keeping at most
k per bucket, and then ranked per group over the survivors.  The k best of a
group are always among the k best of the bucket they fall in, so the result
is exact, and the second round sees at most k·buckets rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """Salt buckets for a hot group: four per core of the session, at least 64.

    A group holding a third of all rows then spreads over every core, and the
    second round ranks at most k per bucket.
    """
    return max(64, 4 * df.sparkSession.sparkContext.defaultParallelism)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column | None = None,
    buckets: int | None = None,
    rank_column: str = "position",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken as given).

    ``salt`` spreads a group over ``buckets`` tasks (default: ``default_buckets``);
    by default it is a hash of all columns, so equal rows share a bucket.
    """
    if buckets is None:
        buckets = default_buckets(df)
    if salt is None:
        salt = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    salted = df.withColumn("__salt", F.pmod(salt, F.lit(buckets)))
    first = salted.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order))
    ).filter(F.col("__r") <= k)
    second = first.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ).filter(F.col(rank_column) <= k)
    return second.drop("__salt", "__r")
