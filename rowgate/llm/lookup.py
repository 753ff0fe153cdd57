"""Joins with a table of unique keys that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_PART = 1000


def looked_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns that ``table``, unique in ``keys``, has for them; rows without a match go.

    A key of more than a thousandth of all rows is frequent.  There are fewer than a thousand of these, so
    their entries are broadcast and their rows stay where they are; all other rows are joined by a shuffle.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    frequent = counts.filter(F.col("__n") * FREQUENT_PART > F.lit(rows.count())).select(*keys)
    entries = table.join(F.broadcast(frequent), list(keys), "left_semi")
    others = rows.join(F.broadcast(frequent), list(keys), "left_anti").join(table, list(keys))
    return rows.join(F.broadcast(entries), list(keys)).unionByName(others)
