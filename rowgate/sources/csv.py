"""Headered CSV sources: raw movie files and reject logs.

Options match the files these jobs write: double-quote quoting with doubled
inner quotes, quoted newlines allowed, nothing trimmed, every cell read as
text.  ``multiLine`` makes a file a single split, so one task parses it; pass
``multi_line=False`` for inputs known to hold no quoted newlines.  The records
of large files are spread over the cores once they are parsed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

LARGE_FILE_BYTES = 64 << 20  # the records of a larger file are spread over the cores


def scanned_file() -> Column:
    """The path of the file a row came from, as its name is written on disk."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True,
             recursive: bool = True, schema: str | None = None) -> DataFrame:
    """Headered CSV files as all-text columns named by the header.

    A folder is read recursively; each row carries ``source_file``, the path
    of the file it came from (from the scan's file metadata).
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.csv(path, schema=schema)
    return df.withColumn("__file", scanned_file())


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Rename the scan's file path column."""
    return df.withColumnRenamed("__file", name)


def read_movie_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Raw movie records from headered CSV files, tagged with their file path."""
    return read_by_header(spark, path, multi_line=multi_line)


def read_reject_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reject-log CSV files with whatever columns they carry, as text, plus ``log_file`` and ``log_columns``.

    ``log_columns`` are the names in the log's own header: logs of several layouts can lie in one folder.
    """
    return read_by_header(spark, path, names_column="log_columns").withColumnRenamed("file_path", "log_file")


def file_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The header names and size of every CSV file under ``path``: (file_path, names, file_size).

    Files are read as lines; the header is the first line of the split that
    starts at offset 0, picked with min_by over a per-partition sequence
    number, so no file is read whole and no driver loop is needed.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("value"), scanned_file().alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.col("_metadata.file_size").alias("file_size"))
             .filter(F.col("block_start") == 0)
             .withColumn("seq", F.monotonically_increasing_id()))
    first = lines.groupBy("file_path").agg(F.min_by("value", "seq").alias("header"), F.max("file_size").alias("file_size"))
    # Split on commas outside double quotes, then unquote each name.
    raw = F.split(F.regexp_replace(F.col("header"), "^\\x{feff}", ""), ',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    names = F.transform(raw, lambda n: F.regexp_replace(
        F.regexp_replace(F.regexp_replace(n, "\r$", ""), '^"|"$', ""), '""', '"'))
    return first.select("file_path", names.alias("names"), "file_size")


def as_written(path: str) -> str:
    """``path`` with the characters escaped that Spark would read as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_by_header(spark: SparkSession, path: str | list[str], columns: Sequence[str] | None = None,
                   multi_line: bool = True, names_column: str | None = None) -> DataFrame:
    """Records of every CSV file under ``path``, cells addressed by exact header name.

    A single CSV scan takes one header for all its files and maps the others
    by position, so a file whose columns are missing or reordered would be
    mislabelled.  Here files are grouped by their header (``file_headers``),
    each group is read in one scan, and ``columns`` are selected by exact,
    case-sensitive name; a column a file lacks reads as null.  The groups are
    unioned by name.  Without ``columns``, every name that any file has is read.  Only the distinct headers and the file list of each,
    which Spark's own file listing already holds on the driver, are collected.
    Each row carries ``file_path`` and, under ``names_column``, the names of its file's header.
    """
    large = F.lit(multi_line) & (F.col("file_size") > LARGE_FILE_BYTES)
    layouts = (file_headers(spark, path).groupBy("names", large.alias("large"))
               .agg(F.collect_list("file_path").alias("files"))
               .collect())
    if columns is None:
        columns = list(dict.fromkeys(name for layout in layouts for name in layout["names"] if name))
    out = None
    for layout in layouts:
        names = list(layout["names"])
        # Cells are read by position and named here: the names are known, and Spark's own look at a
        # header fails on file names with brackets.
        scan = read_csv(spark, [as_written(f) for f in layout["files"]], multi_line, recursive=False,
                        schema=", ".join(f"`{k}` STRING" for k in range(len(names))))
        if layout["large"]:  # parsed by one task a file; what follows is shared by all
            scan = scan.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        part = scan.select(*[(F.col(f"`{names.index(c)}`") if c in names else F.lit(None).cast("string")).alias(c)
                             for c in columns], F.col("__file").alias("file_path"),
                           *([F.array(*map(F.lit, names)).alias(names_column)] if names_column else []))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in columns) + ", file_path STRING"
                                     + (f", `{names_column}` ARRAY<STRING>" if names_column else ""))
    return out

