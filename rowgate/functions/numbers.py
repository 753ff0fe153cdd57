"""Number parsers for raw text cells.

Every parse is gated by a regular expression before a ``try_cast``, so the
result never depends on the session's ANSI setting and never admits forms the
rules do not allow (``1e3`` as an integer, hex, ``1_000``, non-ASCII digits).

Strict parsers work on text stripped of Unicode white space and accept only
plain decimal forms.  Lenient parsers work on text with U+0000-U+0020 removed at
both ends, drop an integer's fraction and read 32-bit floats with an optional
``f``/``d`` suffix and the special values NaN and infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.text import control_trim, strip_text

# All patterns end in \z: in Java, $ also matches before a last line end such as U+0085.
# Strict integer: optional sign and ASCII digits.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Strict number: optional sign, digits with optional point and digits (or a
# point and digits), optional exponent.
STRICT_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Lenient integer: optional sign, then digits with optional point and digits, or
# a point and optional digits.  The value is the part before the point.
LENIENT_INT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)\z"
# Lenient float: a decimal with optional exponent and optional f/F/d/D suffix.
LENIENT_FLOAT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\z"
# Lenient special values, compared in lower case: NaN, inf or Infinity with an optional sign.
LENIENT_NAN = ("nan", "+nan", "-nan")
LENIENT_POS_INF = ("inf", "+inf", "infinity", "+infinity")
LENIENT_NEG_INF = ("-inf", "-infinity")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: Column | str, type_name: str = "int", failing: bool = False) -> Column:
    """Exact integer of the stripped cell; null when blank or not an integer.

    ``type_name`` is ``int`` (32-bit) or ``bigint`` (64-bit); out-of-range
    values are not integers of that type.  With ``failing=True`` a non-blank
    value that is not an integer fails the job instead of giving null.
    """
    text = strip_text(c)
    value = F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast(type_name))
    if not failing:
        return value
    return F.when(text == F.lit(""), F.lit(None).cast(type_name)).otherwise(
        F.coalesce(value, F.raise_error(F.concat(F.lit("not an integer: "), text)).cast(type_name))
    )


def strict_number(c: Column | str, failing: bool = False) -> Column:
    """Nearest 64-bit float of the stripped cell; null when blank or not a plain number."""
    text = strip_text(c)
    value = F.when(text.rlike(STRICT_NUMBER_PATTERN), text.try_cast("double"))
    if not failing:
        return value
    return F.when(text == F.lit(""), F.lit(None).cast("double")).otherwise(
        F.coalesce(value, F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double"))
    )


def _lenient_whole(c: Column | str, type_name: str) -> Column:
    """The part before the point of a lenient decimal text, or null when malformed or too large."""
    text = control_trim(c)
    whole = F.substring_index(text, ".", 1)
    return F.when(
        text.rlike(LENIENT_INT_PATTERN),
        # A text like ".5", "-.5" or "." has no digits before the point: its value is 0.
        F.when(whole.isin("", "+", "-"), F.lit(0).cast(type_name)).otherwise(whole.try_cast(type_name)),
    )


def _lenient_real(c: Column | str, type_name: str) -> Column:
    text = control_trim(c)
    lower = F.lower(text)
    decimal = F.regexp_replace(text, "[fFdD]$", "")
    return (
        F.when(text.rlike(LENIENT_FLOAT_PATTERN), decimal.try_cast(type_name))
        .when(lower.isin(*LENIENT_NAN), F.lit(float("nan")).cast(type_name))
        .when(lower.isin(*LENIENT_POS_INF), F.lit(float("inf")).cast(type_name))
        .when(lower.isin(*LENIENT_NEG_INF), F.lit(float("-inf")).cast(type_name))
    )


def lenient_integer(c: Column | str) -> Column:
    """Integer part of a decimal text, as a 32-bit integer; null when malformed or too large."""
    return _lenient_whole(c, "int")


def lenient_bigint(c: Column | str) -> Column:
    """64-bit variant of lenient_integer."""
    return _lenient_whole(c, "bigint")


def lenient_float(c: Column | str) -> Column:
    """32-bit float of a decimal text with optional suffix, or NaN/infinity; else null."""
    return _lenient_real(c, "float")


def lenient_double(c: Column | str) -> Column:
    """64-bit variant of lenient_float, for rule data that asks for ``double`` leniently."""
    return _lenient_real(c, "double")
