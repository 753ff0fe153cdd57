"""Clean projection: valid raw records become typed rows of the clean table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.operators.validation import annotate
from rowgate.rules import RuleSet, cell_resolver, compile_checks


def _field_order(records: DataFrame, rule_set: RuleSet):
    pos = {c: i for i, c in enumerate(records.columns)}
    return sorted(rule_set.fields, key=lambda f: pos.get(f.source_column, len(pos)))


def typed_columns(records: DataFrame, rule_set: RuleSet, schema: str | StructType | None = None,
                  parsed_refs: dict[str, str] | None = None):
    """Target-named, typed expressions for every field of the rule set.

    Text fields are cleaned in the profile's way; typed fields use the
    profile's parser, so the value checked is the value stored.  When
    ``parsed_refs`` maps a source column to the column already holding its
    parsed value (see ``annotate(keep_parsed=True)``), that column is used
    instead of parsing again.  When ``schema`` is given, each target is cast
    to its type there.
    """
    d = rule_set.dialect
    cell = cell_resolver(records)
    refs = parsed_refs or {}
    types = {}
    if schema is not None:
        st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        types = {f.name: f.dataType for f in st.fields}
    cols = []
    for f in _field_order(records, rule_set):
        if f.source_column in refs:
            value = F.col(refs[f.source_column])
        else:
            parsed = d.parse(cell(f.source_column), f.target_type)
            value = d.text(cell(f.source_column)) if parsed is None else parsed
        if f.target_column in types:
            value = value.cast(types[f.target_column])
        cols.append(value.alias(f.target_column))
    return cols


def rule_schema(records: DataFrame, rule_set: RuleSet) -> str:
    """The clean table's schema as the rule data alone describes it, in ``typed_columns`` order."""
    return ", ".join(f"`{f.target_column}` {'string' if f.target_type == 'text' else f.target_type}"
                     for f in _field_order(records, rule_set))


def clean_projection(
    records: DataFrame,
    rule_set: RuleSet,
    schema: str | StructType | None = None,
    keep: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Typed clean rows of the records the rule set accepts; others are dropped."""
    annotated = annotate(records, rule_set, keep_parsed=True)
    refs = {c.rule.source_column: c.parsed_ref
            for c in compile_checks(rule_set, cell_resolver(records)) if c.parsed_ref is not None}
    kept = [F.col(k) for k in keep if k in records.columns]
    return annotated.filter(F.col("is_valid")).select(
        *kept, *typed_columns(records, rule_set, schema, refs)
    )
