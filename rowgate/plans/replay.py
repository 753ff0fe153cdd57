"""Replaying stored rejects that pass today's rules.

A replay writes one table, ``replayed``: the moved rejects' ids with their clean rows.  The current clean
table is the staged rows and these; the current reject table is the stored rejects without these ids.  So
one commit changes both, and neither large table is rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.json import decode_record
from rowgate.operators.projection import clean_projection
from rowgate.plans.validation import movie_rule_sets
from rowgate.rules import RuleSet
from rowgate.session import new_work_dir
from rowgate.sinks.publish import committed_runs, publish_run, read_published
from rowgate.sources.tables import MOVIE_HEADERS, STAGING_COLUMNS, STAGING_SCHEMA, read_table

REPLAYED_SCHEMA = f"id BIGINT, {STAGING_SCHEMA}"


def current_tables(spark: SparkSession, staged: DataFrame, rejects: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The clean and the reject table after all replays in ``root``, both as of one moment."""
    moved = read_published(spark, root, "replayed", REPLAYED_SCHEMA, committed_runs(spark, root))
    return staged.select(*STAGING_COLUMNS).unionByName(moved.drop("id")), rejects.join(moved.select("id"), "id", "left_anti")


def replay_rejects(spark: SparkSession, rejects: DataFrame, rule_set: RuleSet, root: str,
                   run_id: str | None = None, on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Move the rejects that pass ``rule_set`` to the clean table; returns ``rows_moved`` and ``rows_remaining``.

    Rejects that an earlier replay moved are left out, so a second run moves nothing.
    """
    moved = read_published(spark, root, "replayed", "id BIGINT")
    seen = Observation("replay_seen")
    payload = decode_record("raw_record")
    records = (rejects.join(moved, "id", "left_anti").observe(seen, F.count(F.lit(1)).alias("n"))
               .select("id", *[payload[h].alias(h) for h in MOVIE_HEADERS]))
    passed = Observation("replay_moved")
    rows = (clean_projection(records, rule_set, STAGING_SCHEMA, keep=("id",)).select("id", *STAGING_COLUMNS)
            .observe(passed, F.count(F.lit(1)).alias("n")))
    publish_run(spark, root, {"replayed": rows}, run_id=run_id, on_step=on_step)
    n_moved = int(passed.get["n"])
    return spark.createDataFrame([(n_moved, int(seen.get["n"]) - n_moved)], "rows_moved BIGINT, rows_remaining BIGINT")


def replay_stored_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored rejects under today's strict rules and return the moved rows with their reject ids."""
    root = new_work_dir(spark, "replay")
    replay_rejects(spark, read_table(spark, folder, "stored_rejects"), movie_rule_sets(spark, folder)["strict"], root)
    return read_published(spark, root, "replayed", REPLAYED_SCHEMA)
