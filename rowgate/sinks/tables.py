"""Appends and merges into path-addressed tables.

Tables here are folders of Parquet files.  Appends add files and never touch
existing ones; merges write a new version of the table in one Spark write job,
whose output committer makes the new files appear together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.operators.rejects import stamp_audit_columns


class NullReasonError(ValueError):
    """A batch bound for the audit table holds a row without a reason."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def ensure_table(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """Create an empty table at ``path`` when none exists; an existing one is left as is."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if not path_exists(spark, path):
        spark.createDataFrame([], st).write.mode("errorifexists").format(fmt).save(path)
    return read_table_at(spark, path, st, fmt)


def read_table_at(spark: SparkSession, path: str, schema: str | StructType | None = None,
                  fmt: str = "parquet") -> DataFrame:
    df = spark.read.format(fmt).load(path)
    if schema is None:
        return df
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows; existing rows are kept and reruns add the rows again."""
    df.write.mode("append").format(fmt).save(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC.

    Each task writes its rows in batches of ``batch_size`` statements in its own
    transaction; ``num_partitions`` caps the number of concurrent connections
    (Spark coalesces to it).  Columns the frame lacks take the table's
    defaults, so a table with generated ids and load times needs none from us.
    For PostgreSQL JSONB columns, pass ``stringtype=unspecified`` in the URL or
    properties so text is accepted as JSON.
    """
    options = {"batchsize": str(batch_size), **(properties or {})}
    if num_partitions is not None:
        options["numPartitions"] = str(num_partitions)
    df.write.mode("append").jdbc(url, table, properties=options)


def next_id(spark: SparkSession, path: str, id_column: str = "id") -> int:
    """One above the largest id stored at ``path`` (0 for an empty or absent table)."""
    if not path_exists(spark, path):
        return 0
    top = spark.read.parquet(path).agg(F.max(id_column)).first()[0]
    return 0 if top is None else int(top) + 1


def append_stamped(
    spark: SparkSession,
    envelopes: DataFrame,
    path: str,
    time_column: str,
    time_type: str,
    schema: str | StructType,
) -> DataFrame:
    """Append envelopes with new unique ids and the load time; return the rows appended.

    New ids start above every stored id, so the appended rows are exactly
    those with ``id >= base`` when read back.
    """
    base = next_id(spark, path)
    stamped = stamp_audit_columns(envelopes, base, time_column, time_type)
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    append(stamped.select(*[F.col(f.name).cast(f.dataType) for f in st.fields]), path)
    return read_table_at(spark, path, st).filter(F.col("id") >= F.lit(base))


def append_audit(spark: SparkSession, envelopes: DataFrame, path: str, schema: str) -> DataFrame:
    """Bulk-append envelopes to the audit table; refuse the whole batch on a null reason.

    The check runs before anything is written, so a refused batch adds nothing.
    An empty batch writes nothing.
    """
    if envelopes.filter(F.col("error_reason").isNull()).limit(1).count() > 0:
        raise NullReasonError("batch holds an envelope with a null error_reason; nothing appended")
    if envelopes.limit(1).count() == 0:
        return read_table_at(spark, path, schema).limit(0)
    return append_stamped(spark, envelopes, path, "rejected_at", "timestamp", schema)


def identity_key(source_file: Column, raw_record_map: Column, error_reason: Column) -> list[Column]:
    """Comparable identity of an envelope: source, payload entries sorted by key, reason.

    Maps cannot be grouped or joined on, so the decoded payload is compared as
    its key-sorted entry array.
    """
    return [source_file.alias("k_source"),
            F.array_sort(F.map_entries(raw_record_map)).alias("k_record"),
            error_reason.alias("k_reason")]


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
