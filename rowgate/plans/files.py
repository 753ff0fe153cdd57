"""Jobs over landed CSV files: record counts, file tagging, header checks, malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.sources.csv import file_headers, read_movie_csv
from rowgate.sources.feeds import HEADER, RECORD, landed_records, whole_files


def count_records(spark: SparkSession, root: str) -> DataFrame:
    """Records read from every CSV file under ``root`` (quoted newlines do not split records)."""
    return read_movie_csv(spark, root).agg(F.count(F.lit(1)).alias("n_records"))


def tag_source(spark: SparkSession, root: str) -> DataFrame:
    """Each record's row_id with the path of the file it was read from, in one scan."""
    return read_movie_csv(spark, root).select(F.col("row_id").cast("bigint").alias("row_id"), "file_path")


def header_check(spark: SparkSession, root: str, expected: Sequence[str]) -> DataFrame:
    """Per file: expected names missing from its header, and header names not expected."""
    heads = file_headers(spark, root)
    want = F.array(*[F.lit(n) for n in expected])
    return heads.select(
        F.col("file_path").alias("source_file"),
        F.filter(want, lambda e: ~F.array_contains(F.col("names"), e)).alias("missing_columns"),
        F.filter(F.col("names"), lambda n: ~F.array_contains(want, n)).alias("extra_columns"),
    )


def quarantine_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Records of the CSV files under ``root`` that have too few or too many cells or broken quoting.

    Each is returned with its file, the line it starts on, the problem, its cell count (null where the quoting
    is broken) and its raw text.  Reading resumes after a broken record (see ``sources.feeds``).
    """
    malformed = landed_records(whole_files(spark, root), ["source_file"]).filter(~F.col("kind").isin(HEADER, RECORD))
    n_cells = F.when(F.col("cells").isNotNull(), F.size("cells"))
    return malformed.select("source_file", "line_no", F.col("kind").alias("problem"), n_cells.alias("n_cells"), "raw_text")
