"""Rule-driven ingestion of a second dataset: raw customer records.

Nothing here is specific to customers except the dataset name: fields,
types, bounds and messages all come from the rule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.projection import rule_schema, typed_columns
from rowgate.operators.validation import annotate
from rowgate.plans.ingest import ingest_strict
from rowgate.plans.merge import key_part, merge_by_key, merge_history
from rowgate.rules import RuleSet, rules_from_table
from rowgate.session import new_work_dir
from rowgate.sinks.publish import publish_run, read_latest
from rowgate.sources.tables import read_rules, read_table


def customer_rules(spark: SparkSession, folder: str) -> RuleSet:
    return rules_from_table(read_rules(spark, folder), "customers", "strict")


def verdicts_with_values(records: DataFrame, rule_set: RuleSet, key: str, keep=()) -> DataFrame:
    """Key, verdict, and every field typed and cleaned by the rule set's profile."""
    annotated = annotate(records, rule_set)
    return annotated.select(key, *keep, "is_valid", "error_reason", *typed_columns(records, rule_set))


def load_described(spark: SparkSession, records: DataFrame, rule_set: RuleSet, root: str, **options) -> DataFrame:
    """Split records of any dataset by its rules and publish typed valid rows and reject envelopes together.

    Fields, types, bounds and messages come from the rule data alone.  ``records`` hold the raw cells and
    ``source_file``; the tables are ``clean`` and ``rejects`` of the load group ``root``.  Returns run counts.
    """
    cells = [f.source_column for f in rule_set.fields]
    return ingest_strict(spark, records, rule_set, root, rule_schema(records, rule_set), cells, **options)


def ingest_from_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw customer records, then return every record's verdict and typed values."""
    records = read_table(spark, folder, "customer_records")
    load_described(spark, records, customer_rules(spark, folder), new_work_dir(spark, "customer-load"))
    return verdicts_with_values(records, customer_rules(spark, folder), "record_id")


CUSTOMER_SCHEMA = "customer_id BIGINT, record_id BIGINT, received_at TIMESTAMP, customer_name STRING, email STRING"


def upsert_customers(spark: SparkSession, records: DataFrame, rule_set: RuleSet, root: str, **options) -> DataFrame:
    """Merge raw customer records into the table ``customers`` of the load group ``root``; returns the table.

    Each customer keeps the latest valid record received, ties to the largest record id, whether it came
    with this batch or an earlier one.  Only the parts of the table that hold a customer of the batch are rewritten.
    """
    typed = verdicts_with_values(records, rule_set, "record_id", keep=("received_at",)).filter("is_valid")
    return merge_by_key(spark, typed, CUSTOMER_SCHEMA, root, "customers", ["customer_id"],
                        ["received_at", "record_id"], key_part(["customer_id"]), **options)


def latest_customer_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of each customer, merged into a customer table and read back from it."""
    return upsert_customers(spark, read_table(spark, folder, "customer_records"), customer_rules(spark, folder),
                            new_work_dir(spark, "customers"))


def merge_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly landed customer records into the table of customer versions and publish the result.

    Readers of the published table see the old version or the merged one, never a part.
    """
    typed = verdicts_with_values(read_table(spark, folder, "customer_records"), customer_rules(spark, folder),
                                 "record_id", keep=("received_at",))
    states = typed.filter("is_valid").select("customer_id", F.col("received_at").alias("valid_from"),
                                             F.col("record_id").alias("rank"), "customer_name", "email")
    merged = merge_history(read_table(spark, folder, "customer_versions"), states, "customer_id",
                           ("customer_name", "email"))
    root = new_work_dir(spark, "customer-versions")
    publish_run(spark, root, {"versions": merged})
    return read_latest(spark, root, "versions", merged.schema)
