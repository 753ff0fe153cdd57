"""Profiles, staging reports, reject trends and customer ingestion compared with DuckDB."""

import pytest

from rowgate.plans import customers, rejects, reports, staging
from rowgate.plans import reports_sql as sql
from tests.frames import assert_same, duck

CASES = [
    (reports.column_profile, sql.COLUMN_PROFILE_SQL),
    (reports.dedupe_raw_rows, sql.DEDUPE_RAW_ROWS_SQL),
    (reports.redeliveries_per_file, sql.REDELIVERIES_PER_FILE_SQL),
    (staging.dedupe_staged_movies, sql.DEDUPE_STAGED_MOVIES_SQL),
    (staging.genre_breakdown, sql.GENRE_BREAKDOWN_SQL),
    (staging.yearly_summary, sql.YEARLY_SUMMARY_SQL),
    (staging.top_rated_per_year, sql.TOP_RATED_PER_YEAR_SQL),
    (staging.staging_table_scan, sql.STAGING_TABLE_SCAN_SQL),
    (rejects.reject_trend_daily, sql.REJECT_TREND_DAILY_SQL),
    (rejects.reject_defaults_report, sql.REJECT_DEFAULTS_SQL),
    (rejects.decode_stored_rejects, sql.DECODE_STORED_REJECTS_SQL),
    (customers.ingest_from_spec, sql.INGEST_FROM_SPEC_SQL),
    (customers.latest_customer_per_id, sql.LATEST_CUSTOMER_PER_ID_SQL),
]


@pytest.mark.parametrize("plan,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder_name, plan, statement):
    folder = request.getfixturevalue(folder_name)
    assert_same(plan(spark, folder), duck(folder), statement)
