"""Loads of landed CSV files of any number of datasets that only rule data describes.

A dataset is a handful of rule rows: its fields with their header names, types, bounds and messages.  All
datasets are read and judged in one pass over the landed files, by expressions that take the rules as
values, so neither the plan nor the code grows with their number.  One run publishes, in one commit:

* ``files``: each file with the names of its header;
* ``records``: every record with its verdict and its described cells;
* ``malformed``: what could not be read as a record, with its text;
* ``clean_<dataset>``: the valid records of a dataset under its fields' own names and types;
* ``rejects``: source file, raw payload and reasons of the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.numbers import strict_integer, strict_number
from rowgate.functions.text import strip_text
from rowgate.operators.rejects import stamp_audit_columns
from rowgate.plans.ingest import next_reject_id
from rowgate.rules import REASON_SEPARATOR, STRICT
from rowgate.session import new_work_dir
from rowgate.sinks.publish import Run, committed_runs, read_published
from rowgate.sources.feeds import HEADER, RECORD, landed_records
from rowgate.sources.tables import REJECT_SCHEMA, read_table

FILE_COLUMNS = ("file_id", "dataset", "source_file")
FILES_SCHEMA = "file_id BIGINT, dataset STRING, source_file STRING, cells ARRAY<STRING>"
RECORDS_SCHEMA = (FILES_SCHEMA + ", line_no BIGINT, is_valid BOOLEAN, error_reason STRING, texts MAP<STRING,STRING>, "
                  "numbers MAP<STRING,DOUBLE>")
MALFORMED_SCHEMA = "file_id BIGINT, dataset STRING, source_file STRING, line_no BIGINT, kind STRING, raw_text STRING"
TABLES = {
    "files": ["file_id", "source_file", "cells"],
    "records": ["file_id", "source_file", "cells", "line_no", "is_valid", "error_reason", "texts", "numbers"],
    "malformed": ["file_id", "source_file", "line_no", "kind", "raw_text"],
}


def described_fields(rules: DataFrame, profile: str = "strict") -> DataFrame:
    """One row for each dataset: ``dataset`` and ``fields``, its fields in rule order.

    Repeated rule rows count once.  A message that is not given falls back to another one of its field.
    """

    def bound(name: str) -> Column:
        return F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name)

    def message(name: str) -> Column:
        return F.coalesce(name, "msg_type", "msg_range", "msg_missing",
                          F.concat("source_column", F.lit(" is invalid"))).alias(name)

    field = F.struct(
        F.coalesce("check_order", F.lit(2**31 - 1)).alias("check_order"), "source_column",
        F.coalesce("target_column", "source_column").alias("target_column"), "target_type",
        F.coalesce("checked", F.lit(False)).alias("checked"),
        F.coalesce("min_exclusive", F.lit(False)).alias("min_exclusive"), bound("min_value"), bound("max_value"),
        message("msg_missing"), message("msg_type"), message("msg_range"))
    return (rules.filter(F.col("profile") == profile).dropDuplicates(["dataset", "source_column"])
            .groupBy("dataset").agg(F.array_sort(F.collect_list(field)).alias("fields")))


def _number(cell: Column, field: Column) -> Column:
    """The cell as its field's type has it, as a 64-bit float; null for text and where it does not fit."""
    kind = field["target_type"]
    return (F.when(kind == "int", strict_integer(cell, "int").cast("double"))
            .when(kind == "bigint", strict_integer(cell, "bigint").cast("double"))
            .when(kind.isin("double", "float"), strict_number(cell)))


def _is_text(field: Column) -> Column:
    return field["target_type"].isin("string", "text")


def _failure(value: Column) -> Column:
    """The message of a checked field that fails, else null."""
    field, number = value["field"], value["number"]
    low = F.when(field["min_exclusive"], number <= field["min_value"]).otherwise(number < field["min_value"])
    outside = F.coalesce(low, F.lit(False)) | F.coalesce(number > field["max_value"], F.lit(False))
    return (F.when(~field["checked"], None).when(value["text"] == "", field["msg_missing"])
            .when(_is_text(field), None).when(number.isNull(), field["msg_type"])
            .when(outside, field["msg_range"]))


def judged_records(files: DataFrame, fields: DataFrame) -> DataFrame:
    """Headers, records and malformed records of ``files`` with the table each belongs to, and records' verdicts.

    ``texts`` and ``numbers`` hold a record's values by target column; a value that is out of range stays.
    Files of a dataset without rules are kept as malformed records, with their text.
    """
    # The rules are a few rows for each dataset: Spark sees their size and broadcasts them by itself.
    named = files.join(fields, "dataset", "left")
    records = landed_records(named, FILE_COLUMNS, F.transform("fields", lambda f: f["source_column"]))
    values = F.zip_with("cells", "fields", lambda c, f: F.struct(f.alias("field"), strip_text(c).alias("text"),
                                                                 _number(c, f).alias("number")))
    texts = F.transform(F.filter("values", lambda v: _is_text(v["field"])),
                        lambda v: F.struct(v["field"]["target_column"], v["text"]))
    numbers = F.transform(F.filter("values", lambda v: ~_is_text(v["field"])),
                          lambda v: F.struct(v["field"]["target_column"], v["number"]))
    is_record = F.col("kind") == RECORD
    return (records.join(fields, "dataset", "left")
            .withColumn("values", F.when(is_record, values))
            .withColumn("reasons", F.array_compact(F.transform("values", _failure)))
            .select(*FILE_COLUMNS, "cells", "line_no", "kind", "raw_text",
                    F.when(is_record, "records").when(F.col("kind") == HEADER, "files").otherwise("malformed").alias("table"),
                    (F.size("reasons") == 0).alias("is_valid"),
                    F.array_join("reasons", REASON_SEPARATOR).alias("error_reason"),
                    F.map_from_entries(texts).alias("texts"), F.map_from_entries(numbers).alias("numbers")))


def load_feeds(spark: SparkSession, files: DataFrame, rules: DataFrame, root: str, run_id: str | None = None,
               on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Load landed files into the load group ``root`` and publish all tables in one commit.

    ``files`` have file_id, dataset, source_file and content; ``rules`` describe the datasets.  Returns, for each
    dataset that had files, the records read, loaded and rejected and those set aside as malformed.
    """
    fields = described_fields(rules)
    first_id = next_reject_id(spark, root)
    with Run(spark, root, run_id, on_step) as run:
        run.write_split(judged_records(files, fields), "table", TABLES, within=["dataset"])
        records = run.read("records", RECORDS_SCHEMA)
        landed = {r.dataset for r in run.read("files", FILES_SCHEMA).select("dataset").distinct().collect()}
        for dataset, described in fields.collect():
            if dataset in landed:
                own = records.filter((F.col("dataset") == dataset) & F.col("is_valid"))
                run.write(f"clean_{dataset}", own.select("file_id", "line_no", *[
                    _typed(F.col("cells")[i], f.target_type).alias(f.target_column) for i, f in enumerate(described)]))
        payload = F.map_from_arrays(F.transform("fields", lambda f: f["source_column"]),
                                    F.transform("cells", lambda c: F.coalesce(c, F.lit(""))))
        rejects = records.filter("NOT is_valid").join(fields, "dataset").select(
            "source_file", F.to_json(payload).alias("raw_record"), "error_reason")
        run.write("rejects", stamp_audit_columns(rejects, first_id))
        last = run.read("rejects", REJECT_SCHEMA).agg(F.max("id")).first()[0]
        run.commit({"rejects": first_id if last is None else last + 1})
        name = run.name
    return load_counts(spark, root, [name])


def _typed(cell: Column, type_name: str) -> Column:
    value = STRICT.parse(cell, type_name)
    return strip_text(cell) if value is None else value


def load_counts(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    """Records read, loaded, rejected and malformed for each dataset, over the given runs or all."""
    report = file_report(spark, root, runs=runs)
    sums = {n: F.sum(n).alias(n) for n in ("rows_loaded", "rows_rejected", "rows_malformed")}
    return (report.groupBy("dataset").agg(*sums.values())
            .select("dataset", (F.col("rows_loaded") + F.col("rows_rejected") + F.col("rows_malformed")).alias("rows_read"), *sums))


def file_report(spark: SparkSession, root: str, rules: DataFrame | None = None,
                runs: list[str] | None = None) -> DataFrame:
    """One row for each loaded file: its records by outcome and, with ``rules``, how its header differs from them."""
    runs = committed_runs(spark, root) if runs is None else runs
    loaded = F.when(F.col("is_valid"), "rows_loaded").otherwise("rows_rejected")
    found = (read_published(spark, root, "records", RECORDS_SCHEMA, runs).select("file_id", loaded.alias("outcome"))
             .unionByName(read_published(spark, root, "malformed", MALFORMED_SCHEMA, runs)
                          .select("file_id", F.lit("rows_malformed").alias("outcome"))))
    outcomes = ("rows_loaded", "rows_rejected", "rows_malformed")
    counts = found.groupBy("file_id").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    report = read_published(spark, root, "files", FILES_SCHEMA, runs).join(counts, "file_id", "left")
    differences = []
    if rules is not None:
        report = report.join(described_fields(rules), "dataset", "left")
        names = F.coalesce(F.transform("fields", lambda f: f["source_column"]), F.array().cast("array<string>"))
        differences = [F.filter(names, lambda n: ~F.array_contains("cells", n)).alias("missing_fields"),
                       F.filter("cells", lambda n: ~F.array_contains(names, n)).alias("unknown_columns")]
    return report.select("file_id", "dataset", *differences, *[F.coalesce(o, F.lit(0)).alias(o) for o in outcomes])


def load_described_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files of every described dataset; returns each record with its verdict and values."""
    root = new_work_dir(spark, "feeds")
    load_feeds(spark, read_table(spark, folder, "landed_files"), read_table(spark, folder, "feed_rules"), root).show()
    return read_published(spark, root, "records", RECORDS_SCHEMA).select(
        "file_id", "line_no", "dataset", "is_valid", "error_reason", "texts", "numbers")
