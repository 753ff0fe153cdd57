"""Reading a stored table from files or from a database, in parallel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_staging(spark: SparkSession, source: Mapping, schema: str | StructType | None = None) -> DataFrame:
    """Read a table described by ``source`` and cast it to ``schema`` by name.

    ``source`` is ``{"format": "parquet"|"csv"|"orc", "path": ...}`` or
    ``{"format": "jdbc", "url": ..., "table": ..., "properties": {...}}``.
    A JDBC source may add ``partition_column``, ``lower_bound``,
    ``upper_bound`` and ``num_partitions`` so executors read ranges in
    parallel; file sources are split by Spark's file scan.
    """
    fmt = source.get("format", "parquet")
    if fmt == "jdbc":
        props = dict(source.get("properties", {}))
        if "partition_column" in source:
            df = spark.read.jdbc(
                source["url"], source["table"],
                column=source["partition_column"],
                lowerBound=source["lower_bound"], upperBound=source["upper_bound"],
                numPartitions=source.get("num_partitions", 8), properties=props,
            )
        else:
            df = spark.read.jdbc(source["url"], source["table"], properties=props)
    elif fmt == "csv":
        df = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').csv(source["path"]))
    else:
        df = spark.read.format(fmt).load(source["path"])
    if schema is None:
        return df
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                       for f in st.fields])
