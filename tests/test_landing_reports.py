"""Landing-area reports agree with independent SQL over the whole tables."""

from __future__ import annotations

import datetime
import re

import pytest
from monthwise.plans import landing_reports, landing_reports_sql
from monthwise.sources import landing
from tests.oracle import assert_same

CASES = [
    ("snapshot_identity", landing_reports.snapshot_identity, landing_reports_sql.SNAPSHOT_IDENTITY_SQL, False),
    ("latest_snapshot", landing_reports.latest_snapshot, landing_reports_sql.LATEST_SNAPSHOT_SQL, False),
    ("scan_raw_csv", landing_reports.scan_raw_csv, landing_reports_sql.SCAN_RAW_CSV_SQL, False),
    ("skip_preamble", landing_reports.skip_preamble, landing_reports_sql.SKIP_PREAMBLE_SQL, False),
    ("check_raw_shape", landing_reports.check_raw_shape, landing_reports_sql.CHECK_RAW_SHAPE_SQL, False),
    ("clean_period_text", landing_reports.clean_period_text_report, landing_reports_sql.CLEAN_PERIOD_TEXT_SQL, False),
    ("period_to_date", landing_reports.period_to_date_report, landing_reports_sql.PERIOD_TO_DATE_SQL, False),
    ("coerce_numeric", landing_reports.coerce_numeric_report, landing_reports_sql.COERCE_NUMERIC_SQL, False),
    ("keep_monthly_rows", landing_reports.keep_monthly_rows, landing_reports_sql.KEEP_MONTHLY_ROWS_SQL, False),
    ("keep_numeric_rows", landing_reports.keep_numeric_rows, landing_reports_sql.KEEP_NUMERIC_ROWS_SQL, False),
    ("attach_metadata", landing_reports.attach_metadata, landing_reports_sql.ATTACH_METADATA_SQL, False),
    ("yoy_change", landing_reports.yoy_change, landing_reports_sql.YOY_CHANGE_SQL, False),
    ("rolling_mean", landing_reports.rolling_mean, landing_reports_sql.ROLLING_MEAN_SQL, False),
    ("snapshots_to_long", landing_reports.snapshots_to_long, landing_reports_sql.SNAPSHOTS_TO_LONG_SQL, True),
    ("standardise", landing_reports.standardise, landing_reports_sql.STANDARDISE_SQL, False),
    ("series_coverage", landing_reports.series_coverage, landing_reports_sql.SERIES_COVERAGE_SQL, False),
    ("vintage_revisions", landing_reports.vintage_revisions, landing_reports_sql.VINTAGE_REVISIONS_SQL, False),
    ("snapshot_changes", landing_reports.snapshot_changes, landing_reports_sql.SNAPSHOT_CHANGES_SQL, False),
    ("file_quality_report", landing_reports.file_quality_report, landing_reports_sql.FILE_QUALITY_REPORT_SQL, False),
    ("quarantine_bad_records", landing_reports.quarantine_bad_records, landing_reports_sql.QUARANTINE_BAD_RECORDS_SQL, False),
    ("registry_reconciliation", landing_reports.registry_reconciliation, landing_reports_sql.REGISTRY_RECONCILIATION_SQL, False),
    ("fetch_run_status", landing_reports.fetch_run_status, landing_reports_sql.FETCH_RUN_STATUS_SQL, False),
]


@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_landing_report_matches_sql(spark, medium_folder, name, report, sql, ordered):
    assert_same(report(spark, medium_folder), medium_folder, sql, ordered=ordered)


@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_landing_report_matches_sql_on_odd_rows(spark, odd_folder, name, report, sql, ordered):
    assert_same(report(spark, odd_folder), odd_folder, sql, ordered=ordered)


def test_snapshots_without_data_are_listed(spark, medium_folder, scratch_dir):
    kept = landing_reports.records_after_preamble(spark, medium_folder, f"{scratch_dir}/rejected")
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    snapshots = landing_reports.snapshot_identity(spark, medium_folder).where("is_snapshot")
    assert {row["reason"] for row in rejected.collect()} == {"no data row in first 200 records"}
    assert sorted(row[0] for row in snapshots.join(kept, "file_id", "left_anti").select("file_id").collect()) == sorted(row["file_id"] for row in rejected.collect())


def _shuffled_cells(spark, frame):
    """Whether the plan moves records, with their cells, to find those of the wanted files."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_records_of_chosen_snapshots_are_not_moved(spark, small_folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not _shuffled_cells(spark, landing_reports.scan_raw_csv(spark, small_folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_records_after_the_preamble_are_not_moved(spark, small_folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not _shuffled_cells(spark, landing_reports.skip_preamble(spark, small_folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("report", ["quality", "vintages"])
def test_more_records_are_compared_by_more_tasks(spark, small_folder, monkeypatch, report):
    """A task's months are bounded: the number of tasks follows the records, not a setting."""
    monkeypatch.setattr(landing_reports, "RECORDS_A_TASK", 100)
    records = spark.read.parquet(f"{small_folder}/file_records.parquet").count()
    frame = landing_reports.file_quality_report(spark, small_folder) if report == "quality" else landing_reports.vintage_revisions(spark, small_folder)
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(file_id#\d+L, (\d+)\), REPARTITION", frame._jdf.queryExecution().executedPlan().toString())]
    assert tasks and min(tasks) > records / 200


def test_millions_of_files_do_not_move_the_records(spark):
    files, records = spark.range(2_000_000).toDF("file_id"), spark.range(10).toDF("file_id")
    assert not _shuffled_cells(spark, landing.records_of(files, records, ["file_id"]))


def test_values_of_a_month_are_moved_once(spark, small_folder):
    plan = landing_reports.vintage_revisions(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(series_key#\d+, date#\d+", plan)) == 1
