"""Values of the next document in order, without one task for all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_ID = -2 ** 63


def with_next_document(docs: DataFrame, *columns: str, id_column: str = "doc_id") -> DataFrame:
    """Adds ``next_<column>`` from the next document in descending order of ids; the first follows the last.

    Documents without an id come last, and those with the same id in the order of a hash of ``columns``.  A
    single document follows itself, and an empty table stays empty.

    Documents are ordered inside ranges of ids, each with a copy of the documents that the next range begins
    with, so no task sees more than its range.  The driver gets the bounds of the ranges only.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("place", F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)))
    bounds = sorted(set(keyed.agg(F.percentile_approx("place", [k / n for k in range(1, n)])).first()[0] or []))
    ranged = keyed.withColumn("range", F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b < F.col("place"))))
    heads = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.max("place")).collect())
    if not heads:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    after = {head: heads[(k + 1) % len(heads)][0] for k, (_, head) in enumerate(heads)}
    copy = F.create_map(*[F.lit(x) for pair in after.items() for x in pair]).cast("map<long,int>")[F.col("place")]
    stands = F.array_compact(F.array(F.struct("range", F.lit(False).alias("copied")),
                                     F.when(copy.isNotNull(), F.struct(copy.alias("range"), F.lit(True).alias("copied")))))
    order = Window.partitionBy("range").orderBy("copied", F.desc("place"), F.xxhash64(*columns))
    return (ranged.withColumn("stands", F.explode(stands)).drop("range").select("*", "stands.*")
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter("NOT copied").drop("stands", "place", "range", "copied"))
