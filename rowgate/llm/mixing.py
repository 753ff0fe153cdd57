"""Mixing of sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.quality import WORDS
from rowgate.llm.staging import staged, unwrapped, wrapped

#: Ranges of the sampling key; only the range in which a source's budget ends is sorted row by row.
RANGES = 4096
#: The most sources whose plan is sent to every executor, about 100 bytes each.
SENT_SOURCES = 50_000


def word_count(text_column: str = "text") -> Column:
    """The number of words in a text, 0 for a null one."""
    return F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")


def few_symbols(text_column: str = "text") -> Column:
    """A quality weight from 0 to 1 that falls with the number of symbols for each word."""
    symbols = F.regexp_count(F.col(text_column).cast("string"), F.lit(r"[#*$%&|<>]"))
    return (word_count(text_column) + 1) / (word_count(text_column) + 1 + F.coalesce(symbols, F.lit(0)))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """``source`` and ``weight``: the weights in turn over the distinct sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select(F.col(source_column).alias("source")).distinct()
            .select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
                    .cast("double").alias("weight")))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes`` (source, weight, source_size) with ``target``: shares of the budget by weight.

    No target is above ``most`` times its source's size.  What a full source leaves over is shared
    among the others; each pass over the small table fills at least one more source or is the last.
    """
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        is_full = F.col("source_size") * most <= F.col("weight") * per_weight
        taken, open_weight, now_full = sizes.agg(
            F.sum(F.when(is_full, F.col("source_size") * most).otherwise(0.0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))), F.count(F.when(is_full, 1))).first()
        if now_full == full or not open_weight:
            break
        per_weight, full = (total * share - taken) / open_weight, now_full
    return sizes.withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * per_weight))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
                quality: Column | None = None, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", seed: int = 0) -> DataFrame:
    """The documents as struct ``row`` with ``copies``, how often the mix takes each, and its source's plan.

    The mix holds ``share`` times the words of all documents, dealt to sources by ``weights``
    (source, weight).  A source gives as many complete epochs as fit its target; the rest is sampled
    without replacement: each document draws an exponential key, divided by its ``quality`` (a column
    above 0, 1 if absent), and the smallest keys whose sizes fill the rest are taken.  Keys come from
    a hash of id, text and ``seed``, so reruns agree.

    Key ranges are summed first, and only the range where the budget ends is ordered row by row, so
    a source with most of the rows is spread over all tasks.  Adds ``size`` (words), ``source_size``,
    ``target`` and ``copies``.  Null texts have size 0; null sources are one source; a source without
    a weight gets none; rows equal in id and text share one draw; an empty table stays empty.
    """
    quality = F.lit(1.0) if quality is None else quality
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 11) + 0.5) / 2.0 ** 53
    source = F.when(F.col(source_column).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source_column)))
    drawn = wrapped(docs, source=source, size=word_count(text_column),
                    key=-F.log(unit) / F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6)))
    drawn = drawn.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
    narrow = staged(drawn.select("source", "size", "key", "range"), "mix-keys")

    ranges = narrow.groupBy("source", "range").agg(F.sum("size").alias("size"))
    named = weights.select(F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("source"),
                           F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    sizes = staged(ranges.groupBy("source").agg(F.sum("size").alias("source_size")).join(named, "source", "left")
                   .fillna({"weight": 0.0}), "mix-sources", narrow=True)
    plan = (source_targets(sizes, share, most)
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (ranges.withColumn("upto", F.sum("size").over(before)).join(plan.select("source", "rest"), "source")
            .filter("upto >= rest").groupBy("source")
            .agg(F.min(F.struct("range", (F.col("upto") - F.col("size")).alias("before"), "rest")).alias("last"))
            .select("source", "last.*"))
    inside = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (narrow.join(last, ["source", "range"])
           .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
           .filter("middle <= rest").groupBy("source").agg(F.max("key").alias("last_key")))
    plan = staged(plan.join(last.select("source", F.col("range").alias("last_range")), "source", "left")
                  .join(cut, "source", "left"), "mix-plan", narrow=True)
    if plan.count() <= SENT_SOURCES:
        plan = F.broadcast(plan)
    sampled = (F.col("range") < F.col("last_range")) | (
        (F.col("range") == F.col("last_range")) & (F.col("key") <= F.coalesce("last_key", F.lit(-1.0))))
    return (drawn.join(plan, "source")
            .withColumn("copies", F.col("epochs") + F.when(sampled & (F.col("rest") > 0), 1).otherwise(0))
            .select("row", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns only."""
    taken = mix_sources(docs, weights, **options).filter("copies > 0")
    return unwrapped(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
