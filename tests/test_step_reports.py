"""Single steps of the transform and the load agree with independent SQL."""

from __future__ import annotations

import pytest

from monthwise.plans import step_reports, step_reports_sql
from tests.oracle import assert_same

CASES = [
    ("project_long", step_reports_sql.PROJECT_LONG_SQL, False),
    ("sort_by_series", step_reports_sql.SORT_BY_SERIES_SQL, True),
    ("project_fact", step_reports_sql.PROJECT_FACT_SQL, False),
    ("calendar_parts", step_reports_sql.CALENDAR_PARTS_SQL, False),
    ("flag_month_start", step_reports_sql.FLAG_MONTH_START_SQL, False),
    ("measure_for_series", step_reports_sql.MEASURE_FOR_SERIES_SQL, False),
    ("series_gap", step_reports_sql.SERIES_GAP_SQL, False),
    ("gap_magnitude", step_reports_sql.GAP_MAGNITUDE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_step_matches_sql(spark, medium_folder, name, sql, ordered):
    assert_same(getattr(step_reports, name)(spark, medium_folder), medium_folder, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_step_matches_sql_on_odd_rows(spark, odd_folder, name, sql, ordered):
    assert_same(getattr(step_reports, name)(spark, odd_folder), odd_folder, sql, ordered=ordered)
