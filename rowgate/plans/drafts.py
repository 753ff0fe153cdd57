"""Draft field descriptions of datasets, worked out from their landed files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.numbers import strict_integer, strict_number
from rowgate.functions.text import strip_text
from rowgate.operators.running import with_running_total
from rowgate.session import shared_root
from rowgate.sources.feeds import HEADER, RECORD, landed_records
from rowgate.sources.tables import read_table

NUMBER_TYPES = ("int", "bigint", "double")
FIELD = ("dataset", "source_column")


def draft_rules(files: DataFrame, fit_percent: int = 95, outside_percent: int = 1) -> DataFrame:
    """One row for each dataset and header name: how often it occurs, its type and plausible bounds.

    A column's type is the first number type that ``fit_percent`` of its filled cells fit, else text.  The
    bounds leave out ``outside_percent`` of the fitting values at each end, so a few wrong cells don't move them.
    Cells are counted by value before anything else, so the work after that grows with distinct numbers only.
    """
    shared_root(files.sparkSession)
    cell = F.explode(F.arrays_zip("names", "cells")).alias("cell")
    text, value = strip_text("cell.cells"), F.col("value")
    fits = (F.when(F.col("kind") == HEADER, "header").when(text == "", "blank")
            .when(strict_integer(text, "int").isNotNull(), "int").when(strict_integer(text, "bigint").isNotNull(), "bigint")
            .when(strict_number(text).isNotNull(), "double").otherwise("string"))
    tally = (landed_records(files, ["dataset"], with_names=True).filter(F.col("kind").isin(HEADER, RECORD))
             .select("dataset", "kind", cell)
             .select("dataset", F.col("cell.names").alias("source_column"), fits.alias("fits"),
                     F.when(F.col("kind") == RECORD, strict_number(text)).alias("value"))
             .groupBy(*FIELD, "fits", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint())

    def cells(*kinds: str):
        return F.coalesce(F.sum(F.when(F.col("fits").isin(*kinds), F.col("n"))), F.lit(0))

    columns = tally.groupBy(*FIELD).agg(
        cells("header").alias("n_files"), cells(*NUMBER_TYPES, "string").alias("n_values"), cells("blank").alias("n_blank"),
        *[cells(*NUMBER_TYPES[:k + 1]).alias(f"n_{t}") for k, t in enumerate(NUMBER_TYPES)])
    chosen = F.when(F.col("n_values") == 0, "string")
    for t in NUMBER_TYPES:
        chosen = chosen.when(F.col(f"n_{t}") * 100 >= F.col("n_values") * fit_percent, t)
    columns = columns.withColumn("target_type", chosen.otherwise("string")).withColumn(
        "n_fit", F.element_at(F.create_map(*[x for t in NUMBER_TYPES for x in (F.lit(t), F.col(f"n_{t}"))]), F.col("target_type")))

    wide_enough = F.array_position(F.array(*map(F.lit, NUMBER_TYPES)), F.col("fits")) <= F.array_position(
        F.array(*map(F.lit, NUMBER_TYPES)), F.col("target_type"))
    numbers = (tally.filter(F.col("fits").isin(*NUMBER_TYPES))
               .join(columns.filter("target_type <> 'string'").select(*FIELD, "target_type", "n_fit"), [*FIELD])
               .filter(wide_enough).groupBy(*FIELD, "n_fit", "value").agg(F.sum("n").alias("n")))
    ranked = with_running_total(numbers, FIELD, "value", "n", "up_to_here")
    percent = F.col("up_to_here") * 100
    bounds = ranked.groupBy(*FIELD).agg(
        F.min(F.when(percent >= F.col("n_fit") * outside_percent, value)).alias("low"),
        F.min(F.when(percent >= F.col("n_fit") * (100 - outside_percent), value)).alias("high"))
    return columns.join(bounds, [*FIELD], "left").select(
        *FIELD, "n_files", "n_values", "n_blank", "target_type", "low", "high")


def draft_dataset_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed rule data for every dataset that has landed files."""
    return draft_rules(read_table(spark, folder, "landed_files"))
