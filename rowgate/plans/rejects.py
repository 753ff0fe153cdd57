"""Reports and jobs over reject logs and the stored reject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.json import decode_record
from rowgate.operators.rejects import reject_defaults, reject_log_envelope, stamp_audit_columns
from rowgate.operators.validation import annotate
from rowgate.plans.validation import movie_rule_sets, strict_reject_envelopes
from rowgate.session import new_work_dir
from rowgate.sinks.tables import identity_key, next_id
from rowgate.sources.csv import CSV_OPTIONS
from rowgate.sources.tables import MOVIE_COLUMNS, MOVIE_HEADERS, REJECT_LOG_COLUMNS, read_table


def log_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes of every reject-log row: the whole log row is the payload."""
    logs = read_table(spark, folder, "reject_logs")
    return reject_log_envelope(logs, log_path="log_file", payload_columns=REJECT_LOG_COLUMNS)


def reject_log_envelope_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each reject-log row wrapped as source file, JSON of the whole row, and reason."""
    return log_envelopes(spark, folder)


def reject_defaults_report(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes lacking a payload column get the defaults for absent fields."""
    logs = read_table(spark, folder, "reject_logs")
    return reject_defaults(logs.select("source_file", "error_reason"))


def reject_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rejects per load day and rejection message."""
    stored = read_table(spark, folder, "stored_rejects")
    msgs = F.array_distinct(F.filter(F.split(F.col("error_reason"), "; "), lambda m: m != F.lit("")))
    return (stored.filter(F.col("error_reason").isNotNull())
            .select(F.to_date(F.col("created_at")).alias("day"), F.explode(msgs).alias("reason"))
            .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n_rejects")))


def decode_stored_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rejects with their JSON payload decoded back into the twelve raw movie cells.

    One row per stored reject: id, source_file, the twelve cells under the raw
    table's column names (a key the payload lacks, a JSON null and a null
    payload all give null), error_reason and created_at.  Decoding is a narrow
    ``from_json`` to a map, so it scales with the table.
    """
    stored = read_table(spark, folder, "stored_rejects")
    payload = decode_record("raw_record")
    return stored.select("id", "source_file",
                         *[payload[h].alias(c) for h, c in zip(MOVIE_HEADERS, MOVIE_COLUMNS)],
                         "error_reason", "created_at")


def revalidate_stored_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Strict rules applied again to stored payloads; flags reasons that changed."""
    stored = read_table(spark, folder, "stored_rejects")
    rs = movie_rule_sets(spark, folder)["strict"]
    payload = decode_record("raw_record")
    records = stored.select("id", F.col("error_reason").alias("stored_reason"),
                            *[payload[h].alias(h) for h in MOVIE_HEADERS])
    checked = annotate(records, rs)
    return checked.select(
        "id", "is_valid", "error_reason",
        F.coalesce(F.col("error_reason") != F.col("stored_reason"), F.lit(True)).alias("changed"),
    )


def _identity_counts(envelopes: DataFrame, count_name: str) -> DataFrame:
    keys = identity_key(F.col("source_file"), decode_record("raw_record"), F.col("error_reason"))
    return envelopes.select(*keys).groupBy("k_source", "k_record", "k_reason").agg(
        F.count(F.lit(1)).alias(count_name))


def reconcile_log_with_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope identities whose copies differ between the reject logs and the audit table.

    Both sides are pre-aggregated to one row per identity, so the full outer
    join is one-to-one whatever the repeats.
    """
    log = _identity_counts(log_envelopes(spark, folder), "n_log")
    audit = _identity_counts(read_table(spark, folder, "reject_audit"), "n_audit")
    cond = (log["k_source"].eqNullSafe(audit["k_source"])
            & log["k_record"].eqNullSafe(audit["k_record"])
            & log["k_reason"].eqNullSafe(audit["k_reason"]))
    joined = log.join(audit, cond, "full_outer")

    def pick(k):
        return F.when(log["n_log"].isNotNull(), log[k]).otherwise(audit[k])

    out = joined.select(
        pick("k_source").alias("source_file"),
        F.map_from_entries(pick("k_record")).alias("raw_record"),
        pick("k_reason").alias("error_reason"),
        F.coalesce(log["n_log"], F.lit(0)).alias("n_log"),
        F.coalesce(audit["n_audit"], F.lit(0)).alias("n_audit"),
    )
    return out.filter(F.col("n_log") != F.col("n_audit"))


def stamp_audit_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """New ids and load time for this run's strict reject envelopes.

    Ids start above the stored table's largest id.
    """
    base = next_id(spark, f"{folder}/stored_rejects.parquet")
    env = strict_reject_envelopes(spark, folder)
    return stamp_audit_columns(env, base).select("row_id", "id", "created_at")


def write_reject_log(spark: SparkSession, records: DataFrame, rule_set, path: str) -> None:
    """Write strict rejects as a reject-log CSV: source file, five raw cells, reasons."""
    rejected = annotate(records, rule_set).filter(~F.col("is_valid"))
    cells = {"rank": "Rank", "title": "Title", "year": "Year", "rating": "Rating", "votes": "Votes"}
    out = rejected.select(F.col("source_file"),
                          *[F.col(f"`{h}`").alias(c) for c, h in cells.items()],
                          F.col("error_reason"))
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_reject_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strict reject log written as headered CSV and read back as text."""
    from rowgate.sources.csv import read_reject_logs
    from rowgate.sources.tables import read_movie_records

    path = new_work_dir(spark, "reject-log")
    write_reject_log(spark, read_movie_records(spark, folder), movie_rule_sets(spark, folder)["strict"], path)
    return read_reject_logs(spark, path).select(*REJECT_LOG_COLUMNS)
