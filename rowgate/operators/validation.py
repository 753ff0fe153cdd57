"""Validation operators: verdicts, reason lists and the valid/rejected split.

All of them add columns to the input in narrow projections; none shuffles.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.rules import (
    RuleSet,
    all_pass,
    cell_resolver,
    compile_checks,
    drop_staged,
    reasons_array,
    reasons_text,
    staged_messages,
    with_checks,
)


_observations = itertools.count()


def annotate(records: DataFrame, rule_set: RuleSet, prefix: str = "",
             keep_parsed: bool = False) -> DataFrame:
    """Add ``<prefix>reasons``, ``<prefix>error_reason`` and ``<prefix>is_valid``.

    Blank flags and parsed values are computed in a first projection, each
    field's message in a second and the verdict in a third.  After the first sits an observed-metrics
    node that reports the rows checked under this rule set.  Filters are not
    pushed through it, so a filter on the verdict reads the parsed values
    instead of inlining every parse into its predicate: each cell is parsed
    once per row, the generated methods stay small, and the filter runs
    wherever the rows are (after any spread of a narrow scan).
    With ``keep_parsed`` the first projection's columns (``__`` names) are kept.
    """
    checks = compile_checks(rule_set, cell_resolver(records), tag=prefix)
    name = f"rowgate_{rule_set.dataset}_{rule_set.profile}_checked_{next(_observations)}"
    staged = (with_checks(records, checks)
              .observe(name, F.count(F.lit(1)).alias("rows_checked"))
              .withColumns(staged_messages(checks))
              .withColumns({
                  f"{prefix}reasons": reasons_array(checks),
                  f"{prefix}error_reason": reasons_text(checks),
                  f"{prefix}is_valid": all_pass(checks),
              }))
    return staged if keep_parsed else drop_staged(staged)


def annotate_profiles(records: DataFrame, rule_sets: Mapping[str, RuleSet]) -> DataFrame:
    """Verdicts under several profiles in one pass; columns are prefixed ``<profile>_``."""
    out = records
    for name, rs in rule_sets.items():
        out = annotate(out, rs, prefix=f"{name}_")
    return out


def validate(records: DataFrame, rule_set: RuleSet, key: str = "row_id") -> DataFrame:
    """One row per record: key, is_valid, error_reason ("" when valid)."""
    return annotate(records, rule_set).select(key, "is_valid", "error_reason")


def split_valid_rejected(annotated: DataFrame, prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """The valid side and the rejected side of an annotated frame.

    ``is_valid`` is never null, so every row lands on exactly one side.
    """
    ok = F.col(f"{prefix}is_valid")
    return annotated.filter(ok), annotated.filter(~ok)
