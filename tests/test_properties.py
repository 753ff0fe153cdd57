"""Property tests: the Spark parsers against a plain-Python statement of the same rules,
over generated text, and verdicts that do not depend on how the input is partitioned."""

import math
import re
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowgate.functions import numbers
from rowgate.plans import validation

# Unicode white space of strict cleaning.
WHITESPACE = ("\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")
CONTROL = "".join(chr(i) for i in range(0x21))

# Made-up cell texts: digits, signs, points, exponents, suffixes, separators, letters,
# white space and a non-ASCII digit, in any mix.
ALPHABET = "0123456789+-.eEfFdDxnaNIi_,$ \t\u00a0\u3000\u0663"
CELLS = st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=8),
                           st.sampled_from(["2147483647", "2147483648", "-2147483648", "-2147483649",
                                            "NaN", "-inf", "+Infinity", "1e3", ".5", "5.", ".", "008",
                                            "10.0000001", "1.9", "-0.5", "8f", "7,5", ""])),
                 min_size=50, max_size=120)

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def strict_int(s):
    t = s.strip(WHITESPACE)
    if re.fullmatch(r"[+-]?[0-9]+", t, re.ASCII) and INT_MIN <= int(t) <= INT_MAX:
        return int(t)
    return None


def strict_number(s):
    t = s.strip(WHITESPACE)
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t, re.ASCII):
        return float(t)
    return None


def lenient_int(s):
    t = s.strip(CONTROL)
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)", t, re.ASCII):
        return None
    whole = t.split(".")[0]
    if whole in ("", "+", "-"):
        return 0
    return int(whole) if INT_MIN <= int(whole) <= INT_MAX else None


def lenient_float(s):
    t = s.strip(CONTROL)
    low = t.lower()
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?", t, re.ASCII):
        value = float(t.rstrip("fFdD"))
        return struct.unpack("f", struct.pack("f", value))[0] if abs(value) < 3.4e38 else math.copysign(math.inf, value)
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    return None


def _same_float(got, want):
    if want is None or got is None:
        return got is None and want is None
    if math.isnan(want):
        return math.isnan(got)
    if math.isinf(want) or math.isinf(got):
        return got == want
    # Decimal to 32-bit float may round once (Spark) or twice (via a double): allow one step.
    return got == want or abs(got - want) <= abs(want) * 2 ** -23


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=CELLS)
def test_parsers_match_their_rules(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    rows = df.select("i", numbers.strict_integer("c").alias("si"), numbers.strict_number("c").alias("sn"),
                     numbers.lenient_integer("c").alias("li"), numbers.lenient_float("c").alias("lf")).collect()
    for r in rows:
        c = cells[r["i"]]
        assert r["si"] == strict_int(c), c
        want = strict_number(c)
        assert (r["sn"] is None and want is None) or r["sn"] == want, c
        assert r["li"] == lenient_int(c), c
        assert _same_float(r["lf"], lenient_float(c)), c


def test_verdicts_do_not_depend_on_partitioning(spark, odd):
    once = sorted(validation.validate_strict(spark, odd).collect())
    from rowgate.operators.validation import annotate
    from rowgate.sources.tables import read_movie_records

    records = read_movie_records(spark, odd).repartition(7, F.rand(3))
    rs = validation.movie_rule_sets(spark, odd)["strict"]
    spread = sorted(annotate(records, rs).select("row_id", "is_valid", "error_reason").collect())
    assert once == spread
    assert all(r["is_valid"] == (r["error_reason"] == "") for r in once)
