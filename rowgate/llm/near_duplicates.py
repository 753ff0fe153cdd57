"""Near-duplicate documents by circulant MinHash, banding and exact comparison of shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from rowgate.llm.components import connected
from rowgate.llm.range_hash import mixed, range_hashes
from rowgate.llm.staging import staged, unwrapped, wrapped

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it has fewer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[data], [True]])))
    words = range_hashes(data, edges[::2], edges[1::2])
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mixed(runs + words[k:len(words) - width + 1 + k])
    return np.unique(runs)


def signature(hashes: np.ndarray, size: int, at_once: int = 4096) -> np.ndarray:
    """MinHash coordinates from two permutations of the 32-bit numbers.

    The first scatters the shingles; the second, shifted circularly by one more place for each
    coordinate, orders them.
    """
    places = (mixed(hashes) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 2 ** 32 - 1, np.uint32)
    for k in range(0, len(places), at_once):
        order = places[None, k:k + at_once] + shifts
        order ^= order >> np.uint32(16)
        order *= np.uint32(0x7FEB352D)
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x846CA68B)
        order ^= order >> np.uint32(16)
        np.minimum(least, order.min(axis=1), out=least)
    return least


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of coordinates, different for equal coordinates of other bands."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in coordinates.reshape(bands, -1).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of ids ``a``, ``b`` with the two shingle sets."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are at least ``percent`` similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = len(one) + len(other) - len(np.union1d(one, other))
                near.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    near = _with_sets(pairs, sets).select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")
    return staged(near.repartition(8), "links")


def _differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair of a leader ``a`` and a member ``b`` with the set sizes, whether they are ``near``, and the edits.

    ``edits`` are 32-bit hashes of the shingles that only one of them has, or null where ``more`` is false.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for one, other, more in zip(batch.column("set_a"), batch.column("set_b"), batch.column("more").to_pylist()):
                one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                edits = np.setxor1d(one, other, assume_unique=True)
                both = (len(one) + len(other) - len(edits)) // 2
                found.append((len(one), len(other), len(edits), 100 * both >= percent * (both + len(edits)),
                              (edits >> np.uint64(32)).astype(np.uint32).view(np.int32) if more else None))
            columns = zip(*found) if found else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *[pa.array(list(c), t) for c, t in zip(columns, types)]],
                                             ["a", "b", "size_a", "size_b", "n_edits", "near", "edits"])

    return staged(_with_sets(pairs, sets).select("a", "b", "more", "set_a", "set_b").mapInArrow(
        compare, "a long, b long, size_a long, size_b long, n_edits long, near boolean, edits array<int>"), "differences")


def _linked(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of the rows linked to another row that shares a bucket.

    All members of a bucket are compared with its first one, its leader.  Buckets with the same leader are one
    group from there on.  What a group has left are pairs of which at least one side is not near the leader:
    large families among them are joined by further leaders, and the other pairs are found by shared edits.
    So every pair of a bucket is compared, already in one component, or proven to be no link.
    """
    leaders = buckets.groupBy("key").agg(F.min("id").alias("a"))
    led = staged(buckets.join(leaders, "key").filter("id != a").select("a", F.col("id").alias("b")).distinct(), "led", narrow=True)
    more = led.groupBy("a").count().select("a", (F.col("count") > 1).alias("more"))
    members = _differences(led.join(more, "a"), sets, percent)
    labels = _joined(buckets.sparkSession.createDataFrame([], "id long, component long"), members.filter("near").select("a", "b"))
    members = members.filter("edits IS NOT NULL")
    labels = _by_further_leaders(members, labels, sets, percent)
    pairs = _sharing_edits(_labelled(members, labels), percent)
    return _joined(labels, _compared(pairs, sets, percent))


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with their component and whether it is their leader's (``inside``)."""
    component = labels.withColumnRenamed("component", "found")
    for end in "ab":
        members = (members.join(component.withColumnRenamed("id", end), end, "left")
                   .withColumn(f"component_{end}", F.coalesce("found", end)).drop("found"))
    return members.withColumn("inside", F.col("component_a") == F.col("component_b"))


def _by_further_leaders(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The labels after members outside their leader's component were compared with one of themselves.

    A group goes on with another leader while the last one joined an eighth of its open members or more, so
    large families are joined in few passes and none is paired member by member.
    """
    open_members = staged(_labelled(members.select("a", "b"), labels).filter("NOT inside").select("a", "b"), "open", narrow=True)
    while True:
        next_leader = open_members.groupBy("a").agg(F.min(F.struct(F.xxhash64("a", "b").alias("rank"), "b")).alias("next"),
                                                    F.count(F.lit(1)).alias("n_open")).filter("n_open > 1")
        compared = staged(open_members.join(next_leader.select("a", F.col("next.b").alias("leader"), "n_open"), "a").filter("b != leader"), "led", narrow=True)
        pairs = compared.select(F.least("leader", "b").alias("a"), F.greatest("leader", "b").alias("b")).distinct()
        links = _compared(pairs, sets, percent)
        if links.isEmpty():
            return labels
        labels = _joined(labels, links)
        hits = (compared.withColumns({"x": F.least("leader", "b"), "y": F.greatest("leader", "b")})
                .join(links.select(F.col("a").alias("x"), F.col("b").alias("y"), F.lit(True).alias("hit")), ["x", "y"], "left"))
        large = hits.groupBy("a", "n_open").agg(F.count("hit").alias("n")).filter("8 * n >= n_open").select("a")
        open_members = staged(hits.filter("hit IS NULL").select("a", "b").join(large, "a", "left_semi"), "open", narrow=True)


def _sharing_edits(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a group in different components that can still be links, by the edits that they share.

    With D the edits that lead from the leader L to a set, two sets A and B are ``percent`` similar exactly if
    A and B differ in at most s (|A| + |B|) shingles, s = (100 - percent) / (100 + percent), and so if D(A) and D(B)
    share at least (e(A) + e(B)) / 2 edits, where e(X) = |D(X)| - s |X|.  One of these shared edits is then among
    the first of both, whatever the order; the rarest go first, which most sets share with no other.
    Always e >= -s |L|, and e > s |L| for sets that are not near L, which bounds the edits worth looking up.
    """
    share = (100 - percent) / (100 + percent)
    open_groups = members.groupBy("a").agg(F.min("component_b").alias("low"), F.max("component_b").alias("high")).filter("low < high").select("a")
    excess = F.col("n_edits") - share * F.col("size_b")
    edits = staged(members.join(open_groups, "a", "left_semi").select(
        "a", "b", "component_b", "inside", "n_edits", excess.alias("excess"), (share * F.col("size_a")).alias("margin"), F.explode("edits").alias("edit")), "edits")
    common = edits.groupBy("a", "edit").agg(F.count(F.lit(1)).alias("n"), F.min("component_b").alias("low"), F.max("component_b").alias("high"))
    in_order = Window.partitionBy("a", "b").orderBy("n", "edit")
    ranked = (edits.join(common, ["a", "edit"]).withColumn("later", F.col("n_edits") - F.row_number().over(in_order) + 1)
              .filter("low < high"))
    # ``later`` edits, this one included, can still be shared; half the sum of both excesses must be.
    tokens = staged(ranked.select("a", "edit", "b", "component_b", "inside", "excess", "later", F.explode(F.array(F.lit(True), F.lit(False))).alias("with_inside"), "margin")
                    .filter("NOT (inside AND with_inside)")
                    .filter(2 * F.col("later") + 0.01 >= F.col("excess") + F.when(F.col("with_inside"), -F.col("margin")).otherwise(F.col("margin"))), "tokens")
    columns = ("b", "component_b", "excess", "later", "inside", "with_inside")
    one, other = (tokens.select("a", "edit", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in (1, 2))
    needed = F.col("excess_1") + F.col("excess_2") - 0.01
    return (one.join(other, ["a", "edit"]).filter("with_inside_1 = inside_2 AND with_inside_2 = inside_1 AND component_b_1 < component_b_2")
            .filter((2 * F.col("later_1") >= needed) & (2 * F.col("later_2") >= needed))
            .select(F.least("b_1", "b_2").alias("a"), F.greatest("b_1", "b_2").alias("b")).distinct())


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after more links, found on the graph of the components so far."""
    known = labels.withColumnRenamed("component", "c")
    ends = links
    for end in "ab":
        ends = (ends.join(known.withColumnRenamed("id", end), end, "left")
                .withColumn(end, F.coalesce("c", end)).drop("c"))
    merged = connected(ends.filter("a != b")).select(F.col("id").alias("c"), "component")
    old = known.join(merged, "c", "left").select("id", F.coalesce("component", "c").alias("component"))
    new = merged.select(F.col("c").alias("id"), "component")
    return staged(old.union(new).groupBy("id").agg(F.min("component").alias("component")), "components", narrow=True)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 24, rows: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents as struct ``row`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``; a component holds all documents reachable over links.  Signatures of
    ``bands`` times ``rows`` coordinates propose the pairs (a pair at 80 % is missed with probability
    (1 - 0.8 ** rows) ** bands, 3 in a million), and full sets confirm them.  Documents with equal
    sets are one class throughout, represented by one of them, so copies are never paired.

    ``component_id`` is the smallest id of the component and ``kept`` marks one row of each
    component, one with that id.  Texts without words, null ones included, are linked with nothing;
    null ids take part and lose to any other id; repeated rows are copies of each other.
    """
    schema = StructType([
        StructField("row", StructType([f for f in docs.schema])), StructField("row_id", LongType()),
        StructField("n_shingles", LongType()), StructField("digest", BinaryType()),
        StructField("keys", ArrayType(LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column("row").field(text_column):
                hashes = shingles(text.as_py(), width)
                counts.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                keys.append(band_keys(signature(hashes, bands * rows), bands) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("row_id"), pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], schema.names)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, width).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    sketched = staged(wrapped(docs).mapInArrow(sketch, schema), "sketches")
    doc_id = F.col("row").getField(id_column)
    classes = staged(sketched.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("row_id").alias("id"), F.min(F.struct(doc_id.isNull().alias("none"), doc_id.alias("doc"), "row_id")).alias("first")), "classes", narrow=True)

    keyed = classes.select("id").join(sketched.select(F.col("row_id").alias("id"), "keys"), "id").select(
        "id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("key")
    buckets = staged(keyed.join(shared, "key"), "buckets", narrow=True)
    texts = sketched.select(F.col("row_id").alias("id"), F.col("row").getField(text_column).alias("text"))
    sets = staged(texts.join(buckets.select("id").distinct(), "id", "left_semi")
                  .mapInArrow(full_sets, "id long, shingles binary"), "shingles")

    labelled = (classes.join(_linked(buckets, sets, percent), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("kept"))
    members = labelled.select("digest", "component").join(firsts, "component").select("digest", "kept")
    return (sketched.select("row", "row_id", "n_shingles", "digest").join(members, "digest", "left")
            .select("row", "n_shingles", F.when(F.col("kept").isNull(), doc_id).otherwise(F.col("kept.doc")).alias("component_id"),
                    F.coalesce(F.col("kept.row_id") == F.col("row_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each component, with its own columns only."""
    return unwrapped(near_duplicates(docs, **options).filter("kept"))
