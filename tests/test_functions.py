"""Cell-level parsers and the per-field rule verdicts on hand-made edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from rowgate.functions import numbers, text
from rowgate.operators.validation import annotate
from rowgate.rules import bundled_spec, rules_from_spec, rules_from_table
from rowgate.sources.tables import MOVIE_HEADERS


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("+8", 8), ("008", 8), (" 8 ", 8), ("\t8 ", 8), ("1.9", None), ("-0.5", None),
    ("1e3", None), ("0x10", None), ("1,000", None), ("1_000", None), ("2147483647", 2147483647),
    ("2147483648", None), ("١٢", None), ("", None), (None, None), ("MMXVI", None),
])
def test_strict_integer(spark, value, expected):
    assert _one(spark, numbers.strict_integer, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("6", 6.0), ("8.1", 8.1), ("1e1", 10.0), ("-0.01", -0.01), (".5", 0.5), ("8.", 8.0),
    ("NaN", None), ("inf", None), ("8f", None), ("7,5", None), ("$5", None), ("1.2M", None),
    ("   ", None), (None, None),
])
def test_strict_number(spark, value, expected):
    assert _one(spark, numbers.strict_number, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("1.9", 1), ("-0.5", 0), (".5", 0), (".", 0), ("76.0", 76), ("+8", 8), (" 90.5\t", 90),
    ("2147483647.9", 2147483647), ("2147483648", None), ("1e3", None), ("0x10", None),
    ("1,000", None), ("1_000", None), ("١", None), ("", None), (None, None), ("-", None),
])
def test_lenient_integer(spark, value, expected):
    assert _one(spark, numbers.lenient_integer, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("8f", 8.0), ("8d", 8.0), ("1e1", 10.0), ("10.0000001", 10.0), ("inf", math.inf),
    ("-Infinity", -math.inf), ("+nan", "nan"), ("NaN", "nan"), ("7,5", None), ("$5", None),
    ("1.2M", None), ("good", None), ("", None), (None, None), ("0x10", None),
])
def test_lenient_float(spark, value, expected):
    got = _one(spark, numbers.lenient_float, value)
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


def test_lenient_float_is_32_bit(spark):
    assert _one(spark, numbers.lenient_float, "8.1") == pytest.approx(8.100000381469727, abs=0)


def test_strip_and_trim(spark):
    # Made-up cells holding every kind of white space the two profiles treat differently.
    cell = "　\t a b  \n"
    assert _one(spark, text.strip_text, cell) == "a b"
    assert _one(spark, text.strip_text, None) == ""
    assert _one(spark, text.trim_text, "  \ta\t  ") == "\ta\t"
    assert _one(spark, text.trim_text, None) is None
    assert _one(spark, text.is_blank_strict, "\t") is True
    assert _one(spark, text.is_blank_lenient, "\t") is False
    assert _one(spark, text.is_blank_lenient, "   ") is True
    assert _one(spark, text.is_blank_lenient, None) is True


# A made-up record that passes every rule.
VALID = {"Title": "The Paper Lighthouse", "Rank": "57", "Year": "1987", "Runtime (Minutes)": "103",
         "Rating": "6.7", "Votes": "41250", "Revenue (Millions)": "12.5", "Metascore": "58"}


def _verdict(spark, profile, **changes):
    row = dict(VALID, **changes)
    cols = [h for h in MOVIE_HEADERS if h in row]
    df = spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"`{c}` string" for c in cols))
    rs = rules_from_spec(bundled_spec("movies"), profile)
    return annotate(df, rs).select("error_reason").first()[0]


EDGE_CASES = [
    ({}, "", ""),
    ({"Revenue (Millions)": ""}, "Missing Revenue", "Missing Revenue"),
    ({"Rating": "11.0"}, "Rating out of range 0–10", "Rating out of range 0–10"),
    ({"Title": "\t"}, "Missing Title", ""),
    ({"Rank": "0"}, "Rank must be positive", "Rank invalid (must be positive integer)"),
    ({"Rank": ""}, "Rank is not an integer", "Rank invalid (must be positive integer)"),
    ({"Rank": "1.9"}, "Rank is not an integer", ""),
    ({"Rank": " +8 "}, "", ""),
    ({"Year": "1899"}, "Year out of allowed range", "Year out of allowed range (1900-2030)"),
    ({"Year": "2030"}, "", ""),
    ({"Year": ""}, "Year is not an integer", "Year out of allowed range (1900-2030)"),
    ({"Runtime (Minutes)": "401"}, "Runtime out of range 1–400 minutes", "Runtime out of range 1–400 minutes"),
    ({"Runtime (Minutes)": "\t"}, "Missing Runtime", "Runtime out of range 1–400 minutes"),
    ({"Rating": "1e1"}, "", ""),
    ({"Rating": "10.0000001"}, "Rating out of range 0–10", ""),
    ({"Rating": "8f"}, "Rating is not a number", ""),
    ({"Rating": "NaN"}, "Rating is not a number", "Rating out of range 0–10"),
    ({"Votes": "2147483647"}, "", ""),
    ({"Votes": "-0.5"}, "Votes is not an integer", ""),
    ({"Votes": "1,000"}, "Votes is not an integer", "Votes must be non-negative"),
    ({"Votes": "2147483648"}, "Votes is not an integer", "Votes must be non-negative"),
    ({"Revenue (Millions)": "inf"}, "Revenue is not a number", ""),
    ({"Metascore": "76.0"}, "Metascore is not an integer", ""),
    ({"Metascore": "101", "Title": ""}, "Missing Title; Metascore out of range 0–100",
     "Missing Title; Metascore out of range 0–100"),
]


@pytest.mark.parametrize("changes,strict,lenient", EDGE_CASES)
def test_rule_profiles(spark, changes, strict, lenient):
    assert _verdict(spark, "strict", **changes) == strict
    assert _verdict(spark, "lenient", **changes) == lenient


def test_absent_checked_column_rejects_every_row(spark):
    df = spark.createDataFrame([("t", "1", "2000", "100", "5", "10", "1.0")],
                               "Title string, Rank string, Year string, `Runtime (Minutes)` string, "
                               "Rating string, Votes string, `Revenue (Millions)` string")
    rs = rules_from_spec(bundled_spec("movies"), "strict")
    assert annotate(df, rs).first()["error_reason"] == "Missing Metascore"


def test_bundled_spec_equals_rule_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/field_rules.parquet")
    for dataset, profiles in (("movies", ("strict", "lenient")), ("customers", ("strict",))):
        spec = bundled_spec(dataset)
        for p in profiles:
            from_table = {f.source_column: f for f in rules_from_table(table, dataset, p).fields}
            from_spec = {f.source_column: f for f in rules_from_spec(spec, p).fields}
            assert from_table == from_spec


def test_missing_message_falls_back_to_type_message(spark):
    spec = bundled_spec("movies")
    rs = rules_from_spec(spec, "strict")
    rating = rs.field("Rating")
    assert rating.message("missing") == "Missing Rating"
    from dataclasses import replace
    assert replace(rating, msg_missing=None).message("missing") == "Rating is not a number"


def test_a_line_end_after_a_number_is_not_part_of_it(spark):
    # U+0085 ends a line in Java's regular expressions.
    assert _one(spark, numbers.lenient_integer, "8.\u0085") is None
    assert _one(spark, numbers.lenient_float, "8\u0085") is None
