"""Validation reports compared with independent DuckDB statements of the rules."""

import pytest

from rowgate.plans import reports, validation
from rowgate.plans import validation_sql as sql
from tests.frames import assert_same, duck

CASES = [
    (validation.validate_strict, sql.VALIDATE_STRICT_SQL),
    (validation.validate_lenient, sql.VALIDATE_LENIENT_SQL),
    (validation.collect_reasons, sql.COLLECT_REASONS_SQL),
    (validation.split_valid_rejected, sql.SPLIT_VALID_REJECTED_SQL),
    (validation.profile_disagreements, sql.PROFILE_DISAGREEMENTS_SQL),
    (validation.clean_projection_strict, sql.CLEAN_PROJECTION_STRICT_SQL),
    (validation.clean_projection_lenient, sql.CLEAN_PROJECTION_LENIENT_SQL),
    (validation.strip_text_report, sql.STRIP_TEXT_SQL),
    (validation.trim_text_report, sql.TRIM_TEXT_SQL),
    (validation.to_int_report, sql.TO_INT_SQL),
    (validation.to_float_report, sql.TO_FLOAT_SQL),
    (validation.lenient_int_report, sql.LENIENT_INT_SQL),
    (validation.lenient_float_report, sql.LENIENT_FLOAT_SQL),
    (validation.check_required, sql.CHECK_REQUIRED_SQL),
    (validation.check_integer, sql.CHECK_INTEGER_SQL),
    (validation.check_number, sql.CHECK_NUMBER_SQL),
    (validation.check_range, sql.CHECK_RANGE_SQL),
    (validation.check_lower_bound, sql.CHECK_LOWER_BOUND_SQL),
    (reports.run_summary, sql.RUN_SUMMARY_SQL),
    (reports.reject_reason_counts, sql.REJECT_REASON_COUNTS_SQL),
    (reports.reject_reason_combinations, sql.REJECT_REASON_COMBINATIONS_SQL),
    (reports.rejects_per_file, sql.REJECTS_PER_FILE_SQL),
    (reports.field_failure_matrix, sql.FIELD_FAILURE_MATRIX_SQL),
    (reports.preview, sql.PREVIEW_SQL),
]


@pytest.mark.parametrize("plan,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder_name, plan, statement):
    folder = request.getfixturevalue(folder_name)
    assert_same(plan(spark, folder), duck(folder), statement)
