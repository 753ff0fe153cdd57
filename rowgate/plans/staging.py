"""Reports and scans over the clean staging table.

The staging table has no key and reruns append exact repeats, so reports
about movies first collapse rows that are equal in all twelve columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.json import row_digest
from rowgate.functions.text import strip_text
from rowgate.operators.topk import top_k_per_group
from rowgate.sources.tables import STAGING_COLUMNS, STAGING_SCHEMA, read_table
from rowgate.sources.staging import read_staging


def distinct_movies(staged: DataFrame, columns: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """Rows equal in all twelve columns (nulls equal) collapsed to one, keeping ``columns``.

    Rows are grouped on a digest of all twelve columns rather than on the
    columns themselves, so only the digest and the kept columns cross the
    shuffle: a summary of years or genres never moves descriptions or actor
    lists.  Floating-point zeros are normalised first, as SQL DISTINCT does.
    """
    return (staged.groupBy(row_digest(staged, STAGING_COLUMNS).alias("__movie"))
            .agg(*[F.any_value(c).alias(c) for c in columns])
            .drop("__movie"))


def dedupe_staged_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct staged row with the number of stored copies."""
    staged = read_table(spark, folder, "staged_movies")
    return staged.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def genre_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies per genre (comma-split, stripped, case kept) and their mean rating."""
    movies = distinct_movies(read_table(spark, folder, "staged_movies"), ["genre", "rating"])
    parts = F.array_distinct(F.filter(
        F.transform(F.split(F.col("genre"), ","), lambda g: strip_text(g)),
        lambda g: g != F.lit(""),
    ))
    return (movies.select(F.explode(parts).alias("genre"), "rating")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.avg("rating").alias("avg_rating")))


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies per release year with mean rating, total revenue and mean metascore."""
    movies = distinct_movies(read_table(spark, folder, "staged_movies"),
                             ["year", "rating", "revenue_millions", "metascore"])
    return movies.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.sum("revenue_millions").alias("total_revenue_millions"),
        F.avg("metascore").alias("avg_metascore"),
    )


def top_rated_per_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k best-rated distinct movies of each year (rating, votes, title, rank order)."""
    movies = distinct_movies(read_table(spark, folder, "staged_movies"),
                             ["year", "rating", "votes", "title", "rank_num"])
    order = [F.col("rating").desc(), F.col("votes").desc(), F.col("title").asc(),
             F.col("rank_num").asc()]
    ranked = top_k_per_group(movies, ["year"], order, k)
    return ranked.select("year", F.col("position").cast("int"), "title", "rating", "votes", "rank_num")


QUANTILE_COLUMNS = ("rating", "runtime_minutes", "votes", "revenue_millions", "metascore")


def approx_field_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of the numeric staging columns.

    percentile_approx keeps a bounded sketch per column, merged across tasks;
    ``accuracy`` 10 000 bounds the rank error by n/10 000, inside 1% of n.
    """
    staged = read_table(spark, folder, "staged_movies")
    qs = [0.25, 0.5, 0.75, 0.9]
    aggs = [F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c)
            for c in QUANTILE_COLUMNS]
    structs = [
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(c)[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))])
        for c in QUANTILE_COLUMNS
    ]
    return staged.agg(*aggs).select(F.inline(F.array(*structs)))


def staging_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole staging table with its twelve typed columns, read in parallel."""
    return read_staging(spark, {"format": "parquet", "path": f"{folder}/staged_movies.parquet"},
                        schema=STAGING_SCHEMA)


def export_csv(staged: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a table as one headered CSV folder at ``path``, replacing any earlier export.

    Quotes are doubled and nothing is trimmed, so the export reads back
    unchanged; a single file is written only on request (it funnels the
    whole table through one task).
    """
    from rowgate.sources.csv import CSV_OPTIONS

    out = staged.coalesce(1) if single_file else staged
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: str = STAGING_SCHEMA) -> DataFrame:
    """An export read back with the table's column types, by header name."""
    return read_staging(spark, {"format": "csv", "path": path}, schema=schema)


def export_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Export the whole staging table as CSV and return it read back."""
    from rowgate.session import new_work_dir

    path = new_work_dir(spark, "export")
    export_csv(staging_table_scan(spark, folder), path)
    return read_export(spark, path)
