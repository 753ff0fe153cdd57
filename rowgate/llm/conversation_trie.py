"""A trie of conversation prefixes, with what sharing each prefix saves.

Every node is a distinct sequence of first turns.  Totals over subtrees come from an Euler tour: each node
has an arc that enters its subtree and one that leaves it, list ranking finds every arc's place in the tour,
and a subtree's total is the difference of the running totals at its two arcs.  Nothing walks the tree level
by level, so a very long conversation costs no extra passes.

Nodes lie on *paths*: a node belongs to its longest member conversation, so each leaf has one path that
runs up until a longer one passes.  A path's nodes enter one after the other, and they leave one after the
other between branches.  List ranking works on these stretches instead of on single arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.lookup import looked_up
from rowgate.llm.staging import staged

NODE = ("depth", "k1", "k2")
ARCS_IN_A_BLOCK = 1 << 16


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations, the empty one included.

    ``turns`` have conv_id, turn, role and text; ``conversations`` have the conv_id of every conversation, also
    of those without turns.  Turns are taken in order of ``turn``, null first, then of a hash of their content;
    null role or text counts as empty, repeated rows are turns of their own, and rows without a conv_id are
    ignored.  Without conversations there is no node.  Other columns are not read.

    Returns conv_id (the smallest member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves, saved_tokens (bytes of text that sharing saves in the subtree) and ends_sha256 (a digest of the
    ids of the conversations that end here).
    """
    rows = staged(_prefixes(turns, conversations), "prefixes")
    nodes = staged(rows.groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("n_bytes").alias("n_bytes"),
        F.min(F.struct((-F.col("length")).alias("minus"), "conv_id")).alias("longest"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2"))
        .select("*", F.col("longest.conv_id").alias("path"), (-F.col("longest.minus")).alias("leaf")).drop("longest"), "nodes")
    placed = staged(_with_branches(nodes), "paths")
    start = _ranked(placed).select("path", F.col("element").alias("run"), "start")
    tops = placed.filter("is_top").select("path", F.col("depth").alias("top"))
    opening = start.join(placed.filter("depth = leaf").select("path", F.col("depth").alias("run")), ["path", "run"])

    # Places in the tour: a path's first stretch holds its enter arcs, top first, and then exits from the leaf up.
    at = (placed.join(opening.select("path", F.col("start").alias("enters")), "path").join(tops, "path")
          .join(start, ["path", "run"]))
    enter = F.col("enters") + F.col("depth") - F.col("top")
    leave = F.col("start") + F.col("run") - F.col("depth") + F.when(F.col("run") == F.col("leaf"), F.col("leaf") - F.col("top") + 1).otherwise(0)
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    totals = _subtree_totals(staged(at.select("path", "depth", enter.alias("enter"), leave.alias("leave"),
                                              (F.col("depth") == F.col("leaf")).cast("long").alias("leaves"), saved.alias("saved")), "arcs"))
    return (placed.join(totals, ["path", "depth"]).join(_digests(rows), [*NODE], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's prefixes: depth, a 128-bit key of the prefix and one of the prefix before it.

    A key combines hashes of (place, role, text) by exclusive or, so it is a running aggregate.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(F.lit(1), role, text).alias("c1"), F.xxhash64(F.lit(2), role, text).alias("c2"))
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy(F.asc_nulls_first("turn"), "c1", "c2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = (narrow.withColumn("depth", F.row_number().over(in_order)).withColumn("length", F.count(F.lit(1)).over(whole).cast("int"))
                .withColumns({f"c{i}": F.xxhash64("depth", f"c{i}") for i in (1, 2)})
                .withColumns({f"k{i}": F.bit_xor(f"c{i}").over(so_far) for i in (1, 2)}))
    deeper = numbered.select("conv_id", "depth", "length", "n_bytes", "k1", "k2",
                             *[F.col(f"k{i}").bitwiseXOR(F.col(f"c{i}")).alias(f"p{i}") for i in (1, 2)])
    lengths = narrow.groupBy("conv_id").agg(F.count(F.lit(1)).cast("int").alias("length"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL")
             .union(lengths.select("conv_id")).distinct().join(lengths, "conv_id", "left")
             .select("conv_id", F.lit(0).alias("depth"), F.coalesce("length", F.lit(0)).alias("length"), zero.alias("n_bytes"),
                     zero.alias("k1"), zero.alias("k2"), none.alias("p1"), none.alias("p2")))
    return deeper.unionByName(roots)


def _with_branches(nodes: DataFrame) -> DataFrame:
    """Nodes with their parent's conv_id, their children, and the stretch of exits (``run``) that each is in.

    The row that ends a stretch also has ``next_path`` or ``next_run``: where the tour goes on after it.
    """
    along = Window.partitionBy("path").orderBy("depth")
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    nodes = nodes.withColumn("is_top", F.lag("depth").over(along).isNull())
    tops = staged(nodes.filter("is_top AND depth > 0").select(
        F.col("path").alias("side"), F.col("depth").alias("top"), (F.col("depth") - 1).alias("depth"),
        F.col("p1").alias("k1"), F.col("p2").alias("k2")), "tops")
    sides = looked_up(tops, nodes.select(*NODE, "path", F.col("conv_id").alias("above")), NODE).select(
        "side", "top", "above", F.struct("path", "depth").alias("parent"))
    sides = _with_next(staged(sides, "sides"))
    branches = sides.groupBy("parent").agg(F.min("side").alias("first_side"), F.count(F.lit(1)).alias("n_sides")).select("parent.*", "first_side", "n_sides")
    joined = (nodes.join(branches, ["path", "depth"], "left")
              .join(sides.select(F.col("side").alias("path"), F.col("top").alias("depth"), "above", "parent", "next_side"), ["path", "depth"], "left"))
    starts_run = (F.col("depth") == F.col("leaf")) | F.col("n_sides").isNotNull()
    over_it = F.lead("first_side").over(upward)
    return joined.select(
        *NODE, "path", "leaf", "is_top", "conv_id", "n_convs", "n_bytes",
        F.coalesce(F.lag("conv_id").over(along), "above").alias("parent_conv_id"),
        (F.coalesce("n_sides", F.lit(0)) + (F.col("depth") < F.col("leaf")).cast("long")).alias("n_children"),
        F.min(F.when(starts_run, F.col("depth"))).over(upward.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        (F.col("is_top") | over_it.isNotNull()).alias("ends_run"),
        F.when(F.col("is_top"), F.col("next_side")).otherwise(over_it).alias("next_path"),
        F.when(F.col("is_top") & F.col("next_side").isNull(), F.col("parent")).alias("next_run"))


def _with_next(sides: DataFrame) -> DataFrame:
    """Adds ``next_side``, the next larger side path of the same parent; a parent's sides may fill many tasks."""
    ranged = staged(sides.repartitionByRange("parent", "side").withColumn("range", F.spark_partition_id()), "siblings")
    within = Window.partitionBy("range", "parent").orderBy("side")
    firsts = ranged.groupBy("parent", "range").agg(F.min("side").alias("first"))
    carried = firsts.select("parent", "range", F.lead("first").over(Window.partitionBy("parent").orderBy("range")).alias("carried"))
    return (ranged.join(carried, ["parent", "range"]).withColumn("next_side", F.coalesce(F.lead("side").over(within), "carried"))
            .drop("range", "carried"))


def _ranked(placed: DataFrame) -> DataFrame:
    """The place in the tour at which each stretch starts, by pointer jumping: ``path``, ``element``, ``start``.

    Each pass doubles the stretches that a pointer skips.  No two point to the same one, so joins stay even.
    """
    leaves = placed.filter("depth = leaf").select(F.col("path").alias("next_path"), F.struct("path", "depth").alias("opens"))
    opening = F.when(F.col("run") == F.col("leaf"), F.col("leaf") - F.col("top") + 1).otherwise(0)
    tops = placed.filter("is_top").select("path", F.col("depth").alias("top"))
    left = staged(placed.filter("ends_run").join(tops, "path").join(leaves, "next_path", "left").select(
        F.struct("path", F.col("run").alias("depth")).alias("at"), F.coalesce("opens", "next_run").alias("next"),
        (F.col("run") - F.col("depth") + 1 + opening).cast("long").alias("arcs")), "stretches")
    while not left.filter("next IS NOT NULL").isEmpty():
        ahead = left.select(F.col("at").alias("next"), F.col("next").alias("after"), F.col("arcs").alias("more"))
        # Stretches whose pointer has passed the end are left as they are: joined, they would share one empty key.
        left = staged(left.join(ahead, "next").select("at", F.col("after").alias("next"), (F.col("arcs") + F.col("more")).alias("arcs"))
                      .unionByName(left.filter("next IS NULL")), "stretches")
    n_arcs = placed.count() * 2
    return left.select("at.path", F.col("at.depth").alias("element"), (F.lit(n_arcs) - F.col("arcs")).alias("start"))


def _subtree_totals(arcs: DataFrame) -> DataFrame:
    """For each node (path, depth) the sums of ``leaves`` and ``saved`` over its subtree.

    Places are dense, so blocks of equal size are known beforehand: each sums its own arcs, and one number for
    each block carries the total on.
    """
    zero = F.lit(0).cast("long")
    both = arcs.select("path", "depth", F.explode(F.array(
        F.struct(F.col("enter").cast("long").alias("place"), F.lit(-1).alias("sign"), "leaves", "saved"),
        F.struct(F.col("leave").cast("long").alias("place"), F.lit(1).alias("sign"), zero.alias("leaves"), zero.alias("saved")))).alias("arc"))
    both = both.select("path", "depth", "arc.*", F.floor(F.col("arc.place") / ARCS_IN_A_BLOCK).alias("block"))
    names = ("leaves", "saved")
    # One row for each 65,536 arcs goes through this window's single task.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("block").agg(*[F.sum(n).alias(n) for n in names]).select(
        "block", *[F.coalesce(F.sum(n).over(before), zero).alias(f"{n}_before") for n in names])
    # Up to the arc itself, whose own value belongs to the subtree: an enter arc counts what lies before it.
    within = Window.partitionBy("block").orderBy("place")
    running = both.join(carried, "block").select("path", "depth", "sign", *[
        (F.col(f"{n}_before") + F.sum(n).over(within) - F.when(F.col("sign") < 0, F.col(n)).otherwise(zero)).alias(n) for n in names])
    return running.groupBy("path", "depth").agg(*[F.sum(F.col("sign") * F.col(n)).alias(n) for n in names])


def _digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    A digest must read its ids in order.  They are joined to texts by ranges in parallel; a node whose ids fill
    several ranges has its few texts fed to the digest one after the other, never held together.
    """
    ends = rows.filter("depth = length").select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id")
    texts = staged(ends.withColumn("range", F.spark_partition_id()).groupBy(*NODE, "range")
                   .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
                   .withColumn("n_ranges", F.count(F.lit(1)).over(Window.partitionBy(*NODE))), "ends")
    split = (texts.filter("n_ranges > 1").repartition(*NODE).sortWithinPartitions(*NODE, "range")
             .select(*NODE, "ids").mapInArrow(_digest_in_order, "depth int, k1 bigint, k2 bigint, digest string"))
    return texts.filter("n_ranges = 1").select(*NODE, F.sha2("ids", 256).alias("digest")).unionByName(split)


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int32()), pa.array([node[1]], pa.int64()),
                                           pa.array([node[2]], pa.int64()), pa.array([digest.hexdigest()])], [*NODE, "digest"])

    for batch in batches:
        for *key, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                yield finished()
            node, digest = key, hashlib.sha256(ids.encode())
    if node is not None:
        yield finished()
