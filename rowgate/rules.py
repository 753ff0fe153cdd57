"""Rule data for record validation, and its compilation into Spark expressions.

A dataset is described by data, not code: for each field, its source column,
target column and type, whether it is checked, its bounds and the message for
each kind of failure (missing, wrong type, out of range).  A *profile* names the
dialect the rules are applied in:

* ``strict`` strips Unicode white space, treats null as blank and accepts only
  plain decimal integers and numbers;
* ``lenient`` removes plain spaces only, drops integer fractions and reads
  32-bit floats with suffixes and NaN/infinity.

Rules are read from a rule table (one row per dataset, profile and field) or
from a bundled YAML spec.  The rule set of one dataset is a handful of rows, so
it is brought to the driver to build expressions; ``MAX_RULES`` bounds it.
Validation itself is a single narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

import dataclasses
import math
import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions import numbers, text

REASON_SEPARATOR = "; "

KIND_MISSING = "missing"
KIND_TYPE = "type"
KIND_RANGE = "range"


@dataclass(frozen=True)
class FieldRule:
    source_column: str
    target_column: str
    target_type: str
    checked: bool
    check_order: int | None = None
    min_value: float | None = None
    max_value: float | None = None
    min_exclusive: bool = False
    msg_missing: str | None = None
    msg_type: str | None = None
    msg_range: str | None = None

    def message(self, kind: str) -> str:
        chosen = {KIND_MISSING: self.msg_missing, KIND_TYPE: self.msg_type,
                  KIND_RANGE: self.msg_range}[kind]
        if chosen is not None:
            return chosen
        # A kind with no message of its own falls back to the nearest one given.
        for other in (self.msg_type, self.msg_range, self.msg_missing):
            if other is not None:
                return other
        return f"{self.source_column} is invalid"


@dataclass(frozen=True)
class RuleSet:
    dataset: str
    profile: str
    fields: tuple[FieldRule, ...]

    @property
    def checked(self) -> tuple[FieldRule, ...]:
        """Checked fields in rule order."""
        ranked = [f for f in self.fields if f.checked]
        return tuple(sorted(ranked, key=lambda f: (f.check_order is None, f.check_order or 0)))

    def field(self, source_column: str) -> FieldRule:
        for f in self.fields:
            if f.source_column == source_column:
                return f
        raise KeyError(source_column)

    @property
    def dialect(self) -> Dialect:
        return dialect_for(self.profile)


def _none_if_nan(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rule_from_mapping(m: Mapping) -> FieldRule:
    order = m.get("check_order")
    return FieldRule(
        source_column=m["source_column"],
        target_column=m.get("target_column") or m["source_column"],
        target_type=m.get("target_type") or "string",
        checked=bool(m.get("checked", False)),
        check_order=None if _none_if_nan(order) is None else int(order),
        min_value=_none_if_nan(m.get("min_value")),
        max_value=_none_if_nan(m.get("max_value")),
        min_exclusive=bool(m.get("min_exclusive") or False),
        msg_missing=m.get("msg_missing"),
        msg_type=m.get("msg_type"),
        msg_range=m.get("msg_range"),
    )


def rules_from_table(rules: DataFrame, dataset: str, profile: str) -> RuleSet:
    """Read one dataset's rules under one profile from a rule table."""
    return rule_sets_from_table(rules, dataset, [profile])[profile]


def rule_sets_from_table(rules: DataFrame, dataset: str, profiles: Iterable[str]) -> dict[str, RuleSet]:
    """Read one dataset's rules under several profiles with a single small collect.

    Rows equal in dataset, profile and source column are copies, so one is
    kept.  The rules of the dataset, one row for each field, come to the driver.
    """
    profiles = list(profiles)
    picked = (
        rules.filter((F.col("dataset") == dataset) & F.col("profile").isin(profiles))
        .collect()
    )
    out = {}
    for profile in profiles:
        unique = {}
        for r in picked:
            if r["profile"] == profile:
                unique.setdefault(r["source_column"], r.asDict())
        if not unique:
            raise ValueError(f"no rules for dataset {dataset!r} and profile {profile!r}")
        fields = tuple(sorted((_rule_from_mapping(m) for m in unique.values()),
                              key=lambda f: f.source_column))
        out[profile] = RuleSet(dataset=dataset, profile=profile, fields=fields)
    return out


def rules_from_spec(spec: Mapping, profile: str) -> RuleSet:
    """Rules from a parsed spec: ``{dataset, profiles: {name: {fields: [...]}}}``."""
    fields = tuple(_rule_from_mapping(m) for m in spec["profiles"][profile]["fields"])
    return RuleSet(dataset=spec["dataset"], profile=profile, fields=fields)


def load_spec(path: str) -> dict:
    """Parse a YAML dataset spec file."""
    import yaml

    with open(path, encoding="utf-8") as fh:
        return yaml.safe_load(fh)


def bundled_spec(dataset: str) -> dict:
    """One of the specs shipped with the package (``movies``, ``customers``)."""
    here = os.path.join(os.path.dirname(__file__), "specs", f"{dataset}.yaml")
    return load_spec(here)


def rules_as_rows(rule_set: RuleSet) -> list[dict]:
    """The rule set in the rule table's row shape, for writing or comparing."""
    out = []
    for f in rule_set.fields:
        row = dataclasses.asdict(f)
        row.update(dataset=rule_set.dataset, profile=rule_set.profile)
        out.append(row)
    return out


# --------------------------------------------------------------------------
# Dialects


@dataclass(frozen=True)
class Dialect:
    """How one profile decides blankness, parses typed values and cleans text."""

    name: str
    blank: Callable[[Column], Column]
    parsers: Mapping[str, Callable[[Column], Column]]
    text: Callable[[Column], Column]
    extra: Mapping[str, object] = field(default_factory=dict)

    def parse(self, c: Column, type_name: str) -> Column | None:
        """Typed value of a cell, or None for text types."""
        if type_name in ("string", "text"):
            return None
        try:
            return self.parsers[type_name](c)
        except KeyError:
            raise ValueError(f"profile {self.name!r} cannot parse type {type_name!r}") from None


STRICT = Dialect(
    name="strict",
    blank=text.is_blank_strict,
    parsers={
        "int": lambda c: numbers.strict_integer(c, "int"),
        "bigint": lambda c: numbers.strict_integer(c, "bigint"),
        "double": numbers.strict_number,
        "float": lambda c: numbers.strict_number(c).cast("float"),
    },
    text=text.strip_text,
)

LENIENT = Dialect(
    name="lenient",
    blank=text.is_blank_lenient,
    parsers={
        "int": numbers.lenient_integer,
        "bigint": numbers.lenient_bigint,
        "float": numbers.lenient_float,
        "double": numbers.lenient_double,
    },
    text=text.lenient_text,
)

DIALECTS = {d.name: d for d in (STRICT, LENIENT)}


def dialect_for(profile: str) -> Dialect:
    try:
        return DIALECTS[profile]
    except KeyError:
        raise ValueError(f"unknown rule profile {profile!r}; known: {sorted(DIALECTS)}") from None


# --------------------------------------------------------------------------
# Compilation


@dataclass(frozen=True)
class FieldCheck:
    """Compiled expressions for one checked field.

    ``blank`` and ``parsed`` read the raw cell; ``kind`` and ``message`` are
    written over ``blank_ref`` and ``parsed_ref``, the names those two values
    get in a first projection.  ``message_ref`` names the message once a second
    projection holds it.  Each parse and message is then computed once per row,
    and generated code stays small.
    """

    rule: FieldRule
    blank: Column          # never null
    parsed: Column | None  # typed value, null when blank or unparsable; None for text
    blank_ref: str
    parsed_ref: str | None
    message_ref: str

    def _staged(self):
        b = F.col(self.blank_ref)
        p = None if self.parsed_ref is None else F.col(self.parsed_ref)
        return b, p

    @property
    def out_of_range(self) -> Column:
        """True/false when parsed, null otherwise (over the staged columns)."""
        _, p = self._staged()
        if p is None:
            return F.lit(None).cast("boolean")
        return _range_test(self.rule, p)

    @property
    def kind(self) -> Column:
        """'missing' | 'type' | 'range' | null, over the staged columns."""
        b, p = self._staged()
        out = F.when(b, F.lit(KIND_MISSING))
        if p is not None:
            out = out.when(p.isNull(), F.lit(KIND_TYPE)).when(_range_test(self.rule, p), F.lit(KIND_RANGE))
        return out

    def kind_code(self, codes: Mapping[str, int]) -> Column:
        """The failure kind as ``codes[kind]``, 0 when the field passes; never null."""
        b, p = self._staged()
        out = F.when(b, F.lit(codes[KIND_MISSING]))
        if p is not None:
            out = (out.when(p.isNull(), F.lit(codes[KIND_TYPE]))
                   .when(_range_test(self.rule, p), F.lit(codes[KIND_RANGE])))
        return out.otherwise(F.lit(0))

    @property
    def message(self) -> Column:
        """The field's failure message or null, over the staged columns."""
        b, p = self._staged()
        r = self.rule
        out = F.when(b, F.lit(r.message(KIND_MISSING)))
        if p is not None:
            out = (out.when(p.isNull(), F.lit(r.message(KIND_TYPE)))
                   .when(_range_test(r, p), F.lit(r.message(KIND_RANGE))))
        return out


def _range_test(rule: FieldRule, value: Column) -> Column:
    tests = []
    if rule.min_value is not None:
        lo = F.lit(float(rule.min_value))
        tests.append(value <= lo if rule.min_exclusive else value < lo)
    if rule.max_value is not None:
        tests.append(value > F.lit(float(rule.max_value)))
    if not tests:
        return F.when(value.isNotNull(), F.lit(False))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.when(value.isNotNull(), out)


def compile_field(rule: FieldRule, dialect: Dialect, cell: Column, tag: str) -> FieldCheck:
    parsed = dialect.parse(cell, rule.target_type)
    return FieldCheck(
        rule=rule,
        blank=dialect.blank(cell),
        parsed=parsed,
        blank_ref=f"__{tag}_blank",
        parsed_ref=None if parsed is None else f"__{tag}_value",
        message_ref=f"__{tag}_message",
    )


def compile_checks(
    rule_set: RuleSet, cell: Callable[[str], Column] = F.col, tag: str = ""
) -> list[FieldCheck]:
    """One FieldCheck per checked field, in rule order.

    ``cell`` maps a source column name to the raw cell expression; a source
    column the input lacks can be supplied as a null literal by the caller.
    """
    d = rule_set.dialect
    return [compile_field(r, d, cell(r.source_column), f"{tag}{rule_set.profile}{i}")
            for i, r in enumerate(rule_set.checked)]


def staged_inputs(checks: Iterable[FieldCheck]) -> dict[str, Column]:
    """First-projection columns (blank flags and parsed values) of the checks."""
    out = {}
    for c in checks:
        out[c.blank_ref] = c.blank
        if c.parsed_ref is not None:
            out[c.parsed_ref] = c.parsed
    return out


def with_checks(df: DataFrame, checks: list[FieldCheck]) -> DataFrame:
    """Add the staged check inputs; drop them later with ``drop_staged``."""
    return df.withColumns(staged_inputs(checks))


def staged_messages(checks: Iterable[FieldCheck]) -> dict[str, Column]:
    """Second-projection columns: each field's message, from which the verdict is derived."""
    return {c.message_ref: c.message for c in checks}


def drop_staged(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


# The verdict and the reason text avoid higher-order functions (``filter``
# with a lambda): those have no generated code, and Spark interprets the whole
# expression tree beneath them row by row.  The reason list does use one
# (array_compact), but only over messages computed from the pinned blank flags
# and parsed values (see ``annotate``), so the interpreted part is a few
# comparisons per field, and the generated methods around it stay small.


def reasons_array(checks: Iterable[FieldCheck]) -> Column:
    """Messages of failing fields in rule order; an empty array when valid."""
    msgs = [F.col(c.message_ref) for c in checks]
    if not msgs:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*msgs))


def reasons_text(checks: Iterable[FieldCheck]) -> Column:
    """Messages of failing fields joined with "; " in rule order; "" when valid."""
    msgs = [F.col(c.message_ref) for c in checks]
    if not msgs:
        return F.lit("")
    return F.concat_ws(REASON_SEPARATOR, *msgs)


def all_pass(checks: Iterable[FieldCheck]) -> Column:
    """True when no field fails; never null."""
    msgs = [F.col(c.message_ref) for c in checks]
    if not msgs:
        return F.lit(True)
    return F.coalesce(*msgs).isNull() if len(msgs) > 1 else msgs[0].isNull()


def reason_text(reasons: Column) -> Column:
    return F.array_join(reasons, REASON_SEPARATOR)


def cell_resolver(df: DataFrame) -> Callable[[str], Column]:
    """Cells by exact source-column name; absent columns read as null."""
    present = set(df.columns)

    def cell(name: str) -> Column:
        if name in present:
            return F.col(f"`{name}`")
        return F.lit(None).cast("string")

    return cell
