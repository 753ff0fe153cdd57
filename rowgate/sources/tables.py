"""Table layouts and readers for the movie ingestion tables.

Raw movie records are addressed by their file header names (``Rank``,
``Runtime (Minutes)`` ...), exactly as a headered CSV read gives them.  The
landed-record table stores the same cells under snake-case names; ``movie_records``
maps one to the other so every operator sees the header names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of a raw movie file, in file order.
MOVIE_HEADERS = (
    "Rank", "Title", "Genre", "Description", "Director", "Actors", "Year",
    "Runtime (Minutes)", "Rating", "Votes", "Revenue (Millions)", "Metascore",
)
# The same cells' column names in the landed-record table, in the same order.
MOVIE_COLUMNS = (
    "rank", "title", "genre", "description", "director", "actors", "year",
    "runtime_minutes", "rating", "votes", "revenue_millions", "metascore",
)
HEADER_TO_COLUMN = dict(zip(MOVIE_HEADERS, MOVIE_COLUMNS))
COLUMN_TO_HEADER = dict(zip(MOVIE_COLUMNS, MOVIE_HEADERS))

# Clean staging table of the strict load.
STAGING_SCHEMA = (
    "rank_num INT, title STRING, genre STRING, description STRING, director STRING, "
    "actors STRING, year INT, runtime_minutes INT, rating DOUBLE, votes INT, "
    "revenue_millions DOUBLE, metascore DOUBLE"
)
STAGING_COLUMNS = (
    "rank_num", "title", "genre", "description", "director", "actors", "year",
    "runtime_minutes", "rating", "votes", "revenue_millions", "metascore",
)
# Clean rows of the lenient load.
LENIENT_CLEAN_SCHEMA = (
    "rank_num INT, title STRING, genre STRING, description STRING, director STRING, "
    "actors STRING, year INT, runtime_minutes INT, rating FLOAT, votes INT, "
    "revenue_millions FLOAT, metascore INT"
)
# Reject table written by the loads.
REJECT_SCHEMA = (
    "id BIGINT, source_file STRING, raw_record STRING, error_reason STRING, "
    "created_at TIMESTAMP_NTZ"
)
# Audit table written by the reject-log reload; error_reason is required.
AUDIT_SCHEMA = (
    "id BIGINT, source_file STRING, raw_record STRING, error_reason STRING, "
    "rejected_at TIMESTAMP"
)
# Columns of a reject-log CSV, in file order.
REJECT_LOG_COLUMNS = ("source_file", "rank", "title", "year", "rating", "votes", "error_reason")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``.

    Spark never splits a row group.  For a table stored as a few large ones, ``partitions`` deals the
    rows out evenly; by default there is no shuffle.
    """
    table = spark.read.parquet(table_path(folder, name))
    return table.repartition(partitions) if partitions else table


def movie_records(landed: DataFrame) -> DataFrame:
    """Landed records with their twelve cells under the file header names.

    Other columns (row_id, source_file, line_no, received_at) are kept first.
    """
    keep = [F.col(c) for c in landed.columns if c not in COLUMN_TO_HEADER]
    cells = [F.col(c).alias(h) for c, h in zip(MOVIE_COLUMNS, MOVIE_HEADERS) if c in landed.columns]
    return landed.select(*keep, *cells)


def read_movie_records(spark: SparkSession, folder: str) -> DataFrame:
    return movie_records(read_table(spark, folder, "movie_rows"))


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "field_rules")
