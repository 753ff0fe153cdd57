"""Helpers shared by the corpus operators: staged tables and columns that survive name clashes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.session import new_work_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def staged(df: DataFrame, name: str, narrow: bool = False) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps read the written rows, so a lost executor repeats a scan and never the work
    behind it, and row ids given before the write stay the same in every later read.  A ``narrow`` table, of a
    few numbers a row, is written in an eighth as many files as a shuffle has partitions.
    """
    path = new_work_dir(df.sparkSession, name)
    if narrow:
        df = df.coalesce(max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8))
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def wrapped(df: DataFrame, **columns) -> DataFrame:
    """``df`` as one struct column ``row``, a unique ``row_id`` and the given columns.

    Names inside ``row`` cannot clash with the columns that an operator adds beside it.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     F.monotonically_increasing_id().alias("row_id"),
                     *[c.alias(n) for n, c in columns.items()])


def unwrapped(df: DataFrame, **columns) -> DataFrame:
    """The original columns of ``row`` followed by ``columns``, which replace any of the same name."""
    new = {n.lower() for n in columns}
    old = [F.col("row").getField(f.name).alias(f.name) for f in df.schema["row"].dataType.fields
           if f.name.lower() not in new]
    return df.select(*old, *[c.alias(n) for n, c in columns.items()])


def pinned(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its columns computed before any later filter.

    Filters are not moved below an observed-metrics node, so a filter on a computed column reads its
    value instead of repeating the whole computation inside the condition.
    """
    return df.observe(name, F.count(F.lit(1)).alias("rows"))
