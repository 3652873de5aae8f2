"""Reports over the long dataset agree with independent SQL, whole tables, two scales."""

from __future__ import annotations

import pytest

from monthwise.plans import long_reports, long_reports_sql
from tests.oracle import assert_same

CASES = [
    ("scan_long_csv", long_reports_sql.SCAN_LONG_CSV_SQL, False),
    ("coerce_date", long_reports_sql.COERCE_DATE_SQL, False),
    ("keep_keyed_rows", long_reports_sql.KEEP_KEYED_ROWS_SQL, False),
    ("null_non_finite", long_reports_sql.NULL_NON_FINITE_SQL, False),
    ("to_storage_decimal", long_reports_sql.TO_STORAGE_DECIMAL_SQL, False),
    ("quarantine_long_rows", long_reports_sql.QUARANTINE_LONG_ROWS_SQL, False),
    ("fact_conflicts", long_reports_sql.FACT_CONFLICTS_SQL, False),
    ("build_dim_series", long_reports_sql.BUILD_DIM_SERIES_SQL, False),
    ("build_dim_date", long_reports_sql.BUILD_DIM_DATE_SQL, False),
    ("dedupe_fact", long_reports_sql.DEDUPE_FACT_SQL, False),
    ("check_primary_keys", long_reports_sql.CHECK_PRIMARY_KEYS_SQL, False),
    ("check_not_null", long_reports_sql.CHECK_NOT_NULL_SQL, False),
    ("check_foreign_keys", long_reports_sql.CHECK_FOREIGN_KEYS_SQL, False),
    ("monthly_series", long_reports_sql.MONTHLY_SERIES_SQL, False),
    ("filter_series", long_reports_sql.FILTER_SERIES_SQL, False),
    ("pivot_pair", long_reports_sql.PIVOT_PAIR_SQL, False),
    ("sort_by_date", long_reports_sql.SORT_BY_DATE_SQL, True),
    ("gap_summary", long_reports_sql.GAP_SUMMARY_SQL, True),
    ("biggest_gaps", long_reports_sql.BIGGEST_GAPS_SQL, True),
    ("pair_self_join", long_reports_sql.PAIR_SELF_JOIN_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, medium_folder, name, sql, ordered):
    report = getattr(long_reports, name)(spark, medium_folder)
    assert_same(report, medium_folder, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_folder, name, sql, ordered):
    report = getattr(long_reports, name)(spark, odd_folder)
    assert_same(report, odd_folder, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES[-4:], ids=[c[0] for c in CASES[-4:]])
def test_report_matches_sql_small(spark, small_folder, name, sql, ordered):
    report = getattr(long_reports, name)(spark, small_folder)
    assert_same(report, small_folder, sql, ordered=ordered)


def test_gap_streaks_match_sql(spark, medium_folder, odd_folder):
    for folder in (medium_folder, odd_folder):
        assert_same(long_reports.gap_streaks(spark, folder), folder, long_reports_sql.GAP_STREAKS_SQL, ordered=True)


def test_gap_streaks_break_at_gaps_and_missing_months(spark):
    import datetime
    from decimal import Decimal

    from monthwise.operators import analysis

    day = datetime.date
    # Made-up gaps of one pair: two negative months, a positive one, then negatives around a missing May.
    rows = [
        ("cpi", "awe", day(2020, 1, 1), 2020, 1, Decimal("-1.000000")),
        ("cpi", "awe", day(2020, 2, 1), 2020, 2, Decimal("-2.500000")),
        ("cpi", "awe", day(2020, 3, 1), 2020, 3, Decimal("0.500000")),
        ("cpi", "awe", day(2020, 4, 1), 2020, 4, Decimal("-0.100000")),
        ("cpi", "awe", day(2020, 6, 1), 2020, 6, Decimal("-0.200000")),
        ("cpi", "awe", day(2020, 12, 1), 2020, 12, Decimal("-0.300000")),
        ("cpi", "awe", day(2021, 1, 1), 2021, 1, Decimal("-0.400000")),
    ]
    gaps = spark.createDataFrame(
        rows, "base_key string, other_key string, date_id date, year int, month int, wage_minus_inflation decimal(19,6)"
    )
    got = sorted((r.start_date, r.end_date, r.months, r.widest_gap) for r in analysis.gap_streaks(gaps).collect())
    assert got == [
        (day(2020, 1, 1), day(2020, 2, 1), 2, Decimal("-2.500000")),
        (day(2020, 4, 1), day(2020, 4, 1), 1, Decimal("-0.100000")),
        (day(2020, 6, 1), day(2020, 6, 1), 1, Decimal("-0.200000")),
        (day(2020, 12, 1), day(2021, 1, 1), 2, Decimal("-0.400000")),
    ]


def test_measures_are_parsed_once(spark):
    """The test for values too large to store reads each of the three measures by one expression."""
    from monthwise.operators import star

    lines = spark.createDataFrame([("1", "2", "1e13"), ("1", "inf", None)], "value string, yoy_change string, rolling_3m string").checkpoint()
    large = star.overflowing_rows(lines)
    assert large._jdf.queryExecution().optimizedPlan().toString().count("inf(inity)") == 3
    assert [row.rolling_3m for row in large.collect()] == [1e13]
