"""Text cleaning expressions.

Two cleaning styles exist because the two rule profiles see white space
differently: the strict profile strips every Unicode white-space character and
treats null as empty text, while the lenient profile only removes plain spaces
and keeps null.  Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space removed by strict cleaning, in code-point order:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000 (the characters Python's str.strip removes).
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class body.
WHITESPACE_CLASS = "".join(f"\\x{{{ord(ch):04x}}}" for ch in UNICODE_WHITESPACE)

# Characters U+0000-U+0020, which a lenient number parse ignores at both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Strict cleaning: null becomes "", then Unicode white space is stripped at both ends."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(UNICODE_WHITESPACE))


def trim_text(c: Column | str) -> Column:
    """Lenient cleaning: U+0020 spaces are removed at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(" "))


def control_trim(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank_strict(c: Column | str) -> Column:
    """True for null, empty or all-white-space text (strict sense); never null."""
    return strip_text(c) == F.lit("")


def is_blank_lenient(c: Column | str) -> Column:
    """True for null or text that is empty once plain spaces are removed; never null."""
    return F.coalesce(trim_text(c) == F.lit(""), F.lit(True))


def lenient_text(c: Column | str) -> Column:
    """Lenient text value: a null or empty cell is null, otherwise spaces are trimmed."""
    col = _col(c)
    return F.when(col.isNull() | (col == F.lit("")), F.lit(None).cast("string")).otherwise(
        trim_text(col)
    )


def collapse_spaces(c: Column | str) -> Column:
    """Make each inner run of Unicode white space a single U+0020 space."""
    return F.regexp_replace(_col(c), f"[{WHITESPACE_CLASS}]+", " ")
