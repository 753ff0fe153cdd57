"""Aggregate data-quality reports over landed movie records.

Aggregations use partial (map-side) aggregation, so a hot key such as the
backfill file, a frequent director or a common rejection message is combined
inside each task before the shuffle; no group is ever collected whole.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.json import cells_digest, text_digest
from rowgate.functions.text import is_blank_strict
from rowgate.operators.topk import top_k_per_group
from rowgate.operators.validation import annotate
from rowgate.plans.validation import PROFILES, both_verdicts, movie_rule_sets
from rowgate.rules import (
    KIND_MISSING,
    KIND_RANGE,
    KIND_TYPE,
    cell_resolver,
    compile_checks,
    with_checks,
)
from rowgate.sources.tables import MOVIE_COLUMNS, MOVIE_HEADERS, read_movie_records, read_table

_observations = itertools.count()


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, accepted and rejected under each profile, from one scan."""
    v = both_verdicts(spark, folder)
    aggs = [F.count(F.lit(1)).alias("rows_read")]
    for p in PROFILES:
        aggs.append(F.count_if(F.col(f"{p}_is_valid")).alias(f"{p}_ok"))
    totals = v.agg(*aggs)
    structs = [
        F.struct(F.lit(p).alias("profile"), F.col("rows_read"),
                 F.col(f"{p}_ok").alias("rows_inserted"),
                 (F.col("rows_read") - F.col(f"{p}_ok")).alias("rows_rejected"))
        for p in PROFILES
    ]
    return totals.select(F.inline(F.array(*structs)))


def _profile_rows(v: DataFrame, cols: list[str]) -> DataFrame:
    """One row per record and profile with that profile's verdict columns."""
    structs = [
        F.struct(F.lit(p).alias("profile"), *[F.col(f"{p}_{c}").alias(c) for c in cols])
        for p in PROFILES
    ]
    keep = [c for c in ("row_id", "source_file", "received_at") if c in v.columns]
    return v.select(*keep, F.inline(F.array(*structs)))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records hit by each rejection message, per profile."""
    rows = _profile_rows(both_verdicts(spark, folder), ["reasons"])
    return (rows.select("profile", F.explode(F.array_distinct("reasons")).alias("reason"))
            .groupBy("profile", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


def reject_reason_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per exact combination of reasons, per profile."""
    rows = _profile_rows(both_verdicts(spark, folder), ["reasons", "error_reason", "is_valid"])
    return (rows.filter(~F.col("is_valid"))
            .groupBy("profile", "error_reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.first(F.size("reasons")).alias("n_messages"))
            .select("profile", "error_reason", "n_rows", F.col("n_messages").cast("int")))


def field_failure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, wrong-type and out-of-range counts per profile and checked field.

    One scan and one global aggregation: every (profile, field, kind) count is
    a conditional count in the same aggregate, then unpivoted.  As in
    ``annotate``, observed-metrics nodes keep the parse, the classification
    into failure kinds and the counting in separate, smaller generated methods.
    """
    records = read_movie_records(spark, folder)
    rule_sets = movie_rule_sets(spark, folder)
    cell = cell_resolver(records)
    codes = {KIND_MISSING: 1, KIND_TYPE: 2, KIND_RANGE: 3}
    kinds, aggs, structs, all_checks = {}, [], [], []
    for p in PROFILES:
        checks = compile_checks(rule_sets[p], cell)
        all_checks.extend(checks)
        for i, chk in enumerate(checks):
            kind_col = f"{p}_{i}_kind"
            # Failure kind as a small code: 1 missing, 2 type, 3 range, 0 none.
            kinds[kind_col] = chk.kind_code(codes)
            names = {}
            for name, code in codes.items():
                names[name] = f"{p}_{i}_{name}"
                aggs.append(F.count_if(F.col(kind_col) == code).alias(names[name]))
            structs.append(F.struct(
                F.lit(p).alias("profile"), F.lit(chk.rule.source_column).alias("field"),
                F.col(names[KIND_MISSING]).alias("n_missing"),
                F.col(names[KIND_TYPE]).alias("n_type"),
                F.col(names[KIND_RANGE]).alias("n_range"),
            ))
    staged = (with_checks(records, all_checks)
              .observe(f"rowgate_movies_failure_matrix_{next(_observations)}",
                       F.count(F.lit(1)).alias("rows_checked"))
              .select(*[v.alias(k) for k, v in kinds.items()])
              .observe(f"rowgate_movies_failure_kinds_{next(_observations)}",
                       F.count(F.lit(1)).alias("rows_classified")))
    return staged.agg(*aggs).select(F.inline(F.array(*structs)))


def rejects_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: records, rejections under each profile, strict reject rate."""
    v = both_verdicts(spark, folder)
    return (v.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(~F.col("strict_is_valid")).alias("n_rejected_strict"),
                 F.count_if(~F.col("lenient_is_valid")).alias("n_rejected_lenient"))
            .withColumn("strict_reject_rate",
                        F.col("n_rejected_strict").cast("double") / F.col("n_records")))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, exact distinct values and longest value of every raw column.

    Cells are unpivoted to (column, value) and aggregated twice: first per
    distinct value, then per column.  The first aggregation groups on each
    value's 32-byte digest and computes the value's length and blankness
    before the shuffle, so long texts (descriptions of 100,000 characters)
    never cross the network; repeats are combined map-side.
    """
    rows = read_table(spark, folder, "movie_rows")
    cells = rows.select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("column_name"), F.col(c).alias("value"))
        for c, h in zip(MOVIE_COLUMNS, MOVIE_HEADERS)
    ])))
    value = F.col("value")
    per_value = cells.groupBy("column_name", text_digest(value).alias("digest")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.length(value)).alias("chars"),
        F.max(value.isNotNull() & is_blank_strict(value)).alias("blank"),
    )
    return (per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("digest").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).alias("n_blank"),
        F.count("digest").alias("n_distinct"),
        F.max("chars").alias("max_chars"),
    ).select("column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
             F.col("n_blank").cast("bigint"), "n_distinct", F.col("max_chars").cast("int")))


def _record_key() -> list[Column]:
    """Identity of a delivered record: its file, its line and a digest of its twelve cells."""
    return [F.col("source_file"), F.col("line_no"),
            cells_digest([F.col(c) for c in MOVIE_COLUMNS]).alias("cells")]


def dedupe_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One kept copy per repeatedly delivered record, with copy count and arrival span.

    Copies share source_file, line_no and all twelve cells, compared through
    a digest of the cells so the shuffle carries 32 bytes instead of the
    texts; the kept one is the earliest received, ties to the smallest row_id
    (min over a struct, combined map-side).
    """
    rows = read_table(spark, folder, "movie_rows")
    return (rows.groupBy(*_record_key())
            .agg(F.min(F.struct("received_at", "row_id")).alias("kept"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .select(F.col("kept.row_id").alias("row_id"), "copies",
                    "first_received_at", "last_received_at"))


def redeliveries_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: records, distinct records and repeat copies delivered again.

    A record's copies share source_file, line_no and all twelve cells (as in
    ``dedupe_raw_rows``).  The first aggregation collapses copies, combined
    map-side, so the backfill file is spread over every task that reads it;
    the second counts per file over the far smaller result.
    """
    rows = read_table(spark, folder, "movie_rows")
    per_record = rows.groupBy(*_record_key()).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("source_file").agg(
        F.sum("copies").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct_records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeat_copies"),
    )


def approx_distinct_per_file(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct titles and directors per landed file.

    A relative standard deviation of 2% keeps nearly every estimate within 5%
    (2.5 standard errors) with 4096 registers per file and column; small
    counts are exact in the sketch's sparse form.  The sketches are merged
    across tasks, so a hot file is combined map-side.
    """
    rows = read_table(spark, folder, "movie_rows")
    return rows.groupBy("source_file").agg(
        F.approx_count_distinct("title", rsd).alias("approx_titles"),
        F.approx_count_distinct("director", rsd).alias("approx_directors"),
    )


def strict_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records with the strict verdict only, prefixed ``strict_``."""
    records = read_movie_records(spark, folder)
    return annotate(records, movie_rule_sets(spark, folder)["strict"], prefix="strict_")


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` strict-valid and ``n`` strict-rejected records by row_id.

    Each side is a top-k (TakeOrderedAndProject), not a full sort.
    """
    v = strict_verdicts(spark, folder)
    cols = ["row_id", F.col("strict_error_reason").alias("error_reason"), F.col("Title").alias("title")]
    valid = v.filter(F.col("strict_is_valid")).orderBy("row_id").limit(n).select(
        F.lit("valid").alias("side"), *cols)
    rejected = v.filter(~F.col("strict_is_valid")).orderBy("row_id").limit(n).select(
        F.lit("rejected").alias("side"), *cols)
    return valid.unionByName(rejected)


def sample_rejects_per_reason(
    spark: SparkSession, folder: str, k: int = 5, seed: int = 17
) -> DataFrame:
    """Up to ``k`` random strict rejects per rejection message.

    Each (message, record) pair gets a pseudo-random key; the ``k`` smallest keys
    per message are a uniform sample, found exactly with the salted two-round
    top-k (``top_k_per_group``): first within (message, salt) buckets, then
    per message over at most k per bucket.  A message carried by a third of
    all rows is thus ranked across every core instead of in one task.
    """
    v = strict_verdicts(spark, folder)
    pairs = (v.filter(~F.col("strict_is_valid"))
             .select("row_id", F.col("strict_error_reason").alias("error_reason"),
                     F.explode(F.array_distinct("strict_reasons")).alias("reason"))
             # A seeded hash of (record, message): as good as random for sampling,
             # and the same on every recomputation, whatever the row order.
             .withColumn("u", F.xxhash64(F.lit(seed), F.col("row_id"), F.col("reason"))))
    ranked = top_k_per_group(pairs, ["reason"], [F.col("u"), F.col("row_id")], k,
                             salt=F.xxhash64("row_id"))
    return ranked.select("reason", "row_id", "error_reason")
