"""Spelling variants: words one edit apart, the rarer ones led back to the more frequent form.

Two words that differ by one edit share their first or their second half exactly.  So words meet in buckets
by hashes of their halves, and each bucket is searched through an index of its words: one half is matched
exactly, then the search goes on across the other half with one error allowed (``word_index``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.staging import staged
from rowgate.llm.word_index import WordIndex

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: About how many words a bucket's index holds; it takes some hundred bytes for each.
BUCKET_WORDS = 25_000


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters in a text, A-Z in lower case and accented letters as they are."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "[^a-zÀ-ÿ]+"), "")


def spelling_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row for each frequent ``word`` of ``occurrences``, which have one row for each time a word occurs.

    Words of at least ``min_length`` code points that occur ``min_count`` times count; null and shorter ones
    don't.  Two are near if one inserted, deleted or replaced code point turns one into the other.  A word's
    ``form`` is its most frequent near word (ties: the first in code-point order) if that occurs ``ratio`` times
    as often, else null; ``root`` follows forms to the last one.  ``n`` and ``form_n`` are the two words'
    occurrences, ``n_near`` is the number of near words.  No rows give none.
    """
    counts = staged(occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    most = -F.col("best.minus")
    led = staged(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(most >= F.col("n") * ratio, c).alias(name) for c, name in ((F.col("best.near"), "form"), (most, "form_n"))]), "forms")
    return led.join(_roots(led), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(led: DataFrame) -> DataFrame:
    """The last form of each word that has one.  Forms grow in frequency, so there are no circles and few passes."""
    roots = staged(led.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        new = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")), "roots")
        roots = new.drop("moved")
        if new.filter("moved").isEmpty():
            return roots


def near_words(counts: DataFrame) -> DataFrame:
    """Every ordered pair of words that are one edit apart: ``word``, ``near`` and ``near_n``.

    ``counts`` holds distinct words with ``n``.  A word waits under the halves that words of its own length and
    of one more or less could share with it, and looks for others under its own two halves.  Where more words
    share a half than a bucket holds, they are dealt over several, and the words that look there visit each.
    """
    length = F.length("word")
    places = F.array_distinct(F.flatten(F.array(*[F.array(
        F.struct(F.lit(True).alias("first"), F.floor((length + d) / 2).cast("int").alias("size")),
        F.struct(F.lit(False).alias("first"), F.ceil((length + d) / 2).cast("int").alias("size"))) for d in (-1, 0, 1)])))
    own = F.when(F.col("at.first"), F.floor(length / 2)).otherwise(F.ceil(length / 2)) == F.col("at.size")
    half = F.when(F.col("at.first"), F.left("word", "at.size")).otherwise(F.right("word", "at.size"))
    halves = counts.select("word", "n", F.explode(places).alias("at")).select(
        "word", "n", "at.*", own.alias("own"), F.xxhash64("at.first", half).alias("half"))
    # At most one row for each few thousand words.
    crowded = halves.groupBy("half").count().filter(F.col("count") > BUCKET_WORDS // 4).select(
        "half", F.ceil(F.col("count") * 4 / BUCKET_WORDS).cast("int").alias("parts"))
    n_buckets = 4 * counts.count() // BUCKET_WORDS + 1
    parts = F.coalesce("parts", F.lit(1))

    def visit(part: Column, waits: Column, looks: Column) -> Column:
        return F.struct(part.cast("int").alias("part"), waits.alias("waits"), looks.alias("looks"))

    yes, no = F.lit(True), F.lit(False)
    visits = F.when(parts == 1, F.array(visit(F.lit(0), yes, F.col("own")))).otherwise(F.concat(
        F.array(visit(F.pmod(F.hash("word"), parts), yes, no)),
        F.when(F.col("own"), F.transform(F.sequence(F.lit(0), parts - 1), lambda p: visit(p, no, yes)))
        .otherwise(F.array().cast("array<struct<part:int,waits:boolean,looks:boolean>>"))))
    placed = (halves.join(F.broadcast(crowded), "half", "left").select("word", "n", "first", "size", "half", F.explode(visits).alias("visit"))
              .select("word", "n", "first", "size", "visit.waits", "visit.looks",
                      F.pmod(F.xxhash64("half", "visit.part"), F.lit(n_buckets)).alias("bucket")))
    return placed.groupBy("first", "bucket").applyInArrow(_near_in_bucket, "word string, near string, near_n bigint").distinct()


def _near_in_bucket(bucket: pa.Table) -> pa.Table:
    """Pairs of near words in a bucket whose words share an exact half; first halves are read from the right."""
    backwards = bucket.num_rows > 0 and bucket["first"][0].as_py()
    words = np.array([w[::-1] if backwards else w for w in bucket["word"].to_pylist()], object)
    waits, looks = (bucket[c].to_numpy() for c in ("waits", "looks"))
    waiting, at = np.unique(words[waits], return_index=True)
    n = bucket["n"].to_numpy()[waits][at]
    index = WordIndex(waiting)
    query, found = index.one_error(words[looks], bucket["size"].to_numpy()[looks])
    turned = slice(None, None, -1 if backwards else 1)
    return pa.table({"word": pa.array([w[turned] for w in words[looks][query]], pa.string()),
                     "near": pa.array([w[turned] for w in waiting[found]], pa.string()), "near_n": pa.array(n[found], pa.int64())})
