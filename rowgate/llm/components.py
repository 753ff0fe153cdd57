"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in links ``a``, ``b``.

    Each pass takes the smallest label among the neighbours and then that label's own label, so
    chains shorten by half or more; labels only fall, and the passes end when none does.
    """
    both = staged(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                               .alias("l")).select("l.*").distinct(), "links", narrow=True)
    labels = staged(both.groupBy(F.col("a").alias("id"))
                    .agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component")), "labels", narrow=True)
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.id == near.a)
                 .select("id", F.col("component").alias("before"), F.least("component", "near").alias("label")))
        own = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        new = staged(lower.join(own, "label").select("id", "before", F.least("label", "next").alias("component")), "labels", narrow=True)
        labels = new.select("id", "component")
        if new.filter("component < before").isEmpty():
            return labels
