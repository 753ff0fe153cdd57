"""Per-record validation reports over landed movie records.

Every function takes a SparkSession and the folder holding the tables, and
returns a lazy DataFrame.  Rules come from the ``field_rules`` table.  All of
these are narrow projections of one scan of ``movie_rows`` (unpivots use
``inline`` over an array of structs), so they scale with the input and never
shuffle; the only exchange is the spread of a scan that has fewer splits than
cores (see ``read_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import numbers
from rowgate.functions.json import record_json
from rowgate.functions.text import is_blank_lenient, is_blank_strict, strip_text, trim_text
from rowgate.operators.projection import clean_projection
from rowgate.operators.rejects import reject_envelope
from rowgate.operators.validation import annotate, annotate_profiles
from rowgate.rules import LENIENT, STRICT, RuleSet, _range_test, rule_sets_from_table
from rowgate.sources.tables import (
    LENIENT_CLEAN_SCHEMA,
    MOVIE_COLUMNS,
    MOVIE_HEADERS,
    STAGING_SCHEMA,
    read_movie_records,
    read_rules,
    read_table,
)

PROFILES = ("strict", "lenient")


def movie_rule_sets(spark: SparkSession, folder: str) -> dict[str, RuleSet]:
    return rule_sets_from_table(read_rules(spark, folder), "movies", PROFILES)


def _unpivot(df: DataFrame, key: list[str], structs: list[Column]) -> DataFrame:
    return df.select(*key, F.inline(F.array(*structs)))


# ---------------------------------------------------------------- cleaning


def strip_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw cell cleaned the strict way: null as "", Unicode white space stripped."""
    rows = read_table(spark, folder, "movie_rows")
    return rows.select("row_id", *[strip_text(c).alias(c) for c in MOVIE_COLUMNS])


def trim_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw cell cleaned the lenient way: plain spaces trimmed, null kept."""
    rows = read_table(spark, folder, "movie_rows")
    return rows.select("row_id", *[trim_text(c).alias(c) for c in MOVIE_COLUMNS])


INT_COLUMNS = ("rank", "year", "runtime_minutes", "votes", "metascore")
NUMBER_COLUMNS = ("rating", "revenue_millions")


def to_int_report(spark: SparkSession, folder: str) -> DataFrame:
    """Strict 32-bit integers of the five integer cells; null when blank or malformed."""
    rows = read_table(spark, folder, "movie_rows")
    return rows.select("row_id", *[numbers.strict_integer(c).alias(c) for c in INT_COLUMNS])


def to_float_report(spark: SparkSession, folder: str) -> DataFrame:
    """Strict 64-bit numbers of Rating and Revenue; null when blank or malformed."""
    rows = read_table(spark, folder, "movie_rows")
    return rows.select("row_id", *[numbers.strict_number(c).alias(c) for c in NUMBER_COLUMNS])


def lenient_int_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient integers (fraction dropped) of the five integer cells."""
    rows = read_table(spark, folder, "movie_rows")
    return rows.select("row_id", *[numbers.lenient_integer(c).alias(c) for c in INT_COLUMNS])


def lenient_float_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient 32-bit floats of Rating and Revenue."""
    rows = read_table(spark, folder, "movie_rows")
    return rows.select("row_id", *[numbers.lenient_float(c).alias(c) for c in NUMBER_COLUMNS])


def row_to_json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's twelve raw cells as a JSON object keyed by header name."""
    rows = read_table(spark, folder, "movie_rows")
    cells = {h: F.col(c) for c, h in zip(MOVIE_COLUMNS, MOVIE_HEADERS)}
    return rows.select("row_id", record_json(cells, "keep").alias("raw_record"))


# ---------------------------------------------------------------- field checks


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Blankness of the checked cells under both profiles' idea of blank."""
    records = read_movie_records(spark, folder)
    fields = [f.source_column for f in movie_rule_sets(spark, folder)["strict"].checked]
    structs = [
        F.struct(F.lit(h).alias("field"),
                 is_blank_strict(F.col(f"`{h}`")).alias("blank_strict"),
                 is_blank_lenient(F.col(f"`{h}`")).alias("blank_lenient"))
        for h in fields
    ]
    return _unpivot(records, ["row_id"], structs)


def _typed_fields(rule_sets, types):
    s, lz = rule_sets["strict"], rule_sets["lenient"]
    return [(f, lz.field(f.source_column)) for f in s.checked if f.target_type in types]


def check_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each integer cell parses under the strict and the lenient parser."""
    records = read_movie_records(spark, folder)
    pairs = _typed_fields(movie_rule_sets(spark, folder), ("int", "bigint"))
    structs = []
    for s, lz in pairs:
        cell = F.col(f"`{s.source_column}`")
        structs.append(F.struct(
            F.lit(s.source_column).alias("field"),
            F.when(~is_blank_strict(cell), STRICT.parse(cell, s.target_type).isNotNull()).alias("strict_ok"),
            LENIENT.parse(cell, lz.target_type).isNotNull().alias("lenient_ok"),
        ))
    return _unpivot(records, ["row_id"], structs)


def check_number(spark: SparkSession, folder: str) -> DataFrame:
    """Whether Rating and Revenue parse as numbers under both parsers."""
    records = read_movie_records(spark, folder)
    pairs = _typed_fields(movie_rule_sets(spark, folder), ("double", "float"))
    structs = []
    for s, lz in pairs:
        cell = F.col(f"`{s.source_column}`")
        structs.append(F.struct(
            F.lit(s.source_column).alias("field"),
            F.when(~is_blank_strict(cell), STRICT.parse(cell, s.target_type).isNotNull()).alias("strict_ok"),
            LENIENT.parse(cell, lz.target_type).isNotNull().alias("lenient_ok"),
        ))
    return _unpivot(records, ["row_id"], structs)


def _bound_report(spark: SparkSession, folder: str, two_sided: bool, names: tuple[str, str]) -> DataFrame:
    records = read_movie_records(spark, folder)
    rs = movie_rule_sets(spark, folder)
    structs = []
    for s in rs["strict"].checked:
        if s.min_value is None or (s.max_value is not None) != two_sided:
            continue
        lz = rs["lenient"].field(s.source_column)
        cell = F.col(f"`{s.source_column}`")
        structs.append(F.struct(
            F.lit(s.source_column).alias("field"),
            _range_test(s, STRICT.parse(cell, s.target_type)).alias(names[0]),
            _range_test(lz, LENIENT.parse(cell, lz.target_type)).alias(names[1]),
        ))
    return _unpivot(records, ["row_id"], structs)


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Whether parsed values of two-sided bounded fields lie outside their ranges."""
    return _bound_report(spark, folder, True, ("strict_out", "lenient_out"))


def check_lower_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Whether parsed values of fields with only a lower bound break it."""
    return _bound_report(spark, folder, False, ("strict_bad", "lenient_bad"))


# ---------------------------------------------------------------- verdicts


def validate_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict verdict per record: is_valid and the "; "-joined reasons."""
    records = read_movie_records(spark, folder)
    rs = movie_rule_sets(spark, folder)["strict"]
    return annotate(records, rs).select("row_id", "is_valid", "error_reason")


def validate_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient verdict per record."""
    records = read_movie_records(spark, folder)
    rs = movie_rule_sets(spark, folder)["lenient"]
    return annotate(records, rs).select("row_id", "is_valid", "error_reason")


def both_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records annotated under both profiles in one pass (strict_*, lenient_* columns)."""
    return annotate_profiles(read_movie_records(spark, folder), movie_rule_sets(spark, folder))


def collect_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Reason lists under both profiles, in rule order; empty lists for valid records."""
    return both_verdicts(spark, folder).select(
        "row_id",
        F.col("strict_reasons").alias("strict_reasons"),
        F.col("lenient_reasons").alias("lenient_reasons"),
    )


def split_valid_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's side (valid or rejected) under each profile."""
    v = both_verdicts(spark, folder)
    structs = [
        F.struct(F.lit(p).alias("profile"),
                 F.when(F.col(f"{p}_is_valid"), F.lit("valid")).otherwise(F.lit("rejected")).alias("side"))
        for p in PROFILES
    ]
    return _unpivot(v, ["row_id"], structs)


def profile_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Records one profile accepts and the other rejects, with both reasons."""
    v = both_verdicts(spark, folder)
    return v.filter(F.col("strict_is_valid") != F.col("lenient_is_valid")).select(
        "row_id",
        F.col("strict_error_reason").alias("strict_reason"),
        F.col("lenient_error_reason").alias("lenient_reason"),
    )


# ---------------------------------------------------------------- projections


def clean_projection_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-valid records as typed rows of the staging table."""
    records = read_movie_records(spark, folder)
    rs = movie_rule_sets(spark, folder)["strict"]
    return clean_projection(records, rs, STAGING_SCHEMA)


def clean_projection_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient-valid records as typed rows with the lenient output types."""
    records = read_movie_records(spark, folder)
    rs = movie_rule_sets(spark, folder)["lenient"]
    return clean_projection(records, rs, LENIENT_CLEAN_SCHEMA)


def strict_reject_envelopes(spark: SparkSession, folder: str, keep=("row_id",)) -> DataFrame:
    records = read_movie_records(spark, folder)
    rs = movie_rule_sets(spark, folder)["strict"]
    return reject_envelope(annotate(records, rs), MOVIE_HEADERS, null_cells="empty", keep=keep)


def reject_envelope_report(spark: SparkSession, folder: str) -> DataFrame:
    """Strict rejects wrapped as source file, untrimmed JSON payload and reasons."""
    return strict_reject_envelopes(spark, folder)
