"""Grouping valid raw records that describe the same film.

Two records are linked when their normalised titles are equal and either
their strict years are equal or their directors (stripped, lower-cased) are
equal and non-empty.  Clusters are the connected components of these links.

Rather than emitting every pair of a group, each record joins at most two
*link groups* — (name, year) and (name, director).  A group is known by its
smallest row id, and a record that is in two groups links them, so the rounds
that find components (see ``connected_components``) only handle the links
between groups, not the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.text import collapse_spaces, strip_text
from rowgate.operators.validation import annotate
from rowgate.plans.validation import movie_rule_sets
from rowgate.rules import STRICT
from rowgate.session import new_work_dir
from rowgate.sources.tables import read_movie_records

SEP = "\u0001"


def link_groups(records: DataFrame) -> DataFrame:
    """(row_id, link) memberships of valid records, both kinds from one pass over them."""
    name = F.lower(collapse_spaces(strip_text(F.col("Title"))))
    year = STRICT.parse(F.col("Year"), "int")
    director = F.lower(strip_text(F.col("Director")))
    base = records.select("row_id", name.alias("name"), year.alias("year"), director.alias("director"))
    by_year = F.concat_ws(SEP, F.lit("y"), "name", F.col("year").cast("string"))
    by_director = F.when(F.col("director") != "", F.concat_ws(SEP, F.lit("d"), "name", "director"))
    return base.select("row_id", F.explode(F.array_compact(F.array(by_year, by_director))).alias("link"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Size estimates start anew from the files.  Those of a checkpointed table are the products of its
    joins' inputs, and double in length with every round.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(memberships: DataFrame) -> DataFrame:
    """(row_id, cluster_id) with cluster_id the smallest row_id of the component.

    Every link group is replaced by its smallest row id, and every record by the smallest of its groups
    plus links from there to its other groups.  ``_smallest_reachable`` then settles the groups.  The joins
    are merge joins, so that no table of labels is gathered on the driver, whatever its size.
    """
    members = _stored(memberships, "memberships")
    groups = members.groupBy("link").agg(F.min("row_id").alias("group"))
    records = _stored(members.join(groups.hint("merge"), "link").groupBy("row_id")
                      .agg(F.min("group").alias("a"), F.collect_set("group").alias("groups")), "records")
    links = records.filter(F.size("groups") > 1).select("a", F.explode("groups").alias("b")).filter("a != b").distinct()
    labels = _smallest_reachable(links).withColumnRenamed("id", "a")
    return (records.select("row_id", "a").join(labels.hint("merge"), "a", "left")
            .select("row_id", F.coalesce("label", "a").alias("cluster_id")))


def _smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, label) with label the smallest id reachable, for every id in the links ``a``, ``b``.

    Each round, an id takes the smallest label among its neighbours and then the
    label that the id its new label names held (pointer jumping), which settles
    long chains in far fewer rounds than plain propagation.  Labels are always
    ids of the same component and never grow, so when no label falls they are
    constant on every component and equal its smallest id.
    """
    both = _stored(links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))),
                   "links")
    labels = _stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                     .select("id", F.least("id", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels.hint("merge"), both["b"] == labels["id"])
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        hop = labels.join(near.hint("merge"), "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("hop"))
        target = labels.select(F.col("id").alias("hop"), F.col("label").alias("jump"))
        new = _stored(hop.join(target.hint("merge"), "hop")
                      .select("id", F.least("hop", "jump").alias("label"), "old"), "labels")
        labels = new.select("id", "label")
        if new.filter(F.col("label") < F.col("old")).isEmpty():
            return labels


def movie_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster id (smallest member row_id) and size for every strict-valid record."""
    records = read_movie_records(spark, folder)
    valid = annotate(records, movie_rule_sets(spark, folder)["strict"]).filter(F.col("is_valid"))
    labels = _stored(connected_components(link_groups(valid)), "clusters")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "cluster_id").select("row_id", "cluster_id", "cluster_size")
