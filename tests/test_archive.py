"""The raw archive keeps every snapshot once, however often and however far an ingest runs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from monthwise.plans import archive_jobs, landing_reports_sql
from monthwise.sinks import archive
from monthwise.sources.storage import run_folder
from monthwise.sources.tables import Tables
from tests.oracle import assert_same, normalise


def test_archive_matches_sql(spark, medium_folder):
    result = archive_jobs.archive_snapshots(spark, medium_folder)
    assert_same(result, medium_folder, landing_reports_sql.ARCHIVE_SNAPSHOTS_SQL)


def test_rerun_and_superset_add_nothing_twice(spark, medium_folder):
    tables = Tables(spark, medium_folder)
    root = run_folder(spark, "archive")
    early = tables.landed_files.where(F.col("modified_at") < F.lit(datetime.datetime(2024, 1, 1)))
    first = archive.archive_landing(spark, early, tables.file_records, root)
    archive_jobs.archive_into(spark, medium_folder, root)
    again = archive_jobs.archive_into(spark, medium_folder, root)
    assert again.files_archived == 0
    assert first.files_archived >= 0
    assert_same(archive.read_archive(spark, root), medium_folder, landing_reports_sql.ARCHIVE_SNAPSHOTS_SQL)
    status = archive.ingest_status(spark, root).agg(F.sum("files_archived")).first()[0]
    assert status == archive.read_ledger(spark, root).count()


def test_unfinished_ingest_is_invisible_and_redone(spark, small_folder):
    tables = Tables(spark, small_folder)
    root = run_folder(spark, "archive")
    snaps = archive.snapshot_files(tables.landed_files, tables.file_records)
    # A made-up stopped ingest: records appended under an id that never reached the ledger.
    stray = tables.file_records.join(snaps.withColumn("snapshot_date", F.to_date("snapshot_ts")), "file_id").select(
        "series_key", "snapshot_ts", "file_id", "record_no", "cell_1", "cell_2", "cell_3",
        F.lit("stopped").alias("ingest_id"), "snapshot_date",
    )
    stray.write.mode("append").partitionBy("snapshot_date").parquet(archive.records_path(root))
    assert archive.read_archive(spark, root).count() == 0
    archive_jobs.archive_into(spark, small_folder, root)
    assert_same(archive.read_archive(spark, root), small_folder, landing_reports_sql.ARCHIVE_SNAPSHOTS_SQL)


def test_non_snapshots_and_copies(spark):
    ts = datetime.datetime
    # Made-up landing area: a snapshot, a copy of it under a snapshot name, a copy name, an empty snapshot.
    files = spark.createDataFrame(
        [
            (1, "/l/cpi_20240101_120000.csv", "cpi_20240101_120000.csv", 10, ts(2024, 1, 1, 12)),
            (2, "/l/cpi_20240201_120000.csv", "cpi_20240201_120000.csv", 10, ts(2024, 2, 1, 12)),
            (3, "/l/cpi_20240101_120000 (1).csv", "cpi_20240101_120000 (1).csv", 10, ts(2024, 1, 2)),
            (4, "/l/wages_20240301_000000.csv", "wages_20240301_000000.csv", 0, ts(2024, 3, 1)),
        ],
        "file_id long, path string, file_name string, size_bytes long, modified_at timestamp_ntz",
    )
    records = spark.createDataFrame(
        [(f, n, c1, "1.0", None) for f in (1, 2, 3) for n, c1 in ((0, "Title"), (1, "2024 JAN"))],
        "file_id long, record_no int, cell_1 string, cell_2 string, cell_3 string",
    )
    root = run_folder(spark, "archive")
    archive.archive_landing(spark, files, records, root)
    archive.archive_landing(spark, files, records, root)
    got = sorted(normalise(archive.read_archive(spark, root).select("file_id", "record_no", "snapshot_date").collect()))
    assert got == [(1, 0, "2024-01-01"), (1, 1, "2024-01-01"), (2, 0, "2024-02-01"), (2, 1, "2024-02-01")]


def test_no_task_of_an_ingest_gathers_all_records(spark, monkeypatch):
    """The ledger's single file is written from counts, not from the records; its task reads few rows."""
    files = spark.range(40).select(
        (F.col("id") + 1).alias("file_id"), F.concat(F.lit("/l/"), "id").alias("path"),
        F.format_string("cpi_20240101_1200%02d.csv", "id").alias("file_name"), F.lit(10).cast("long").alias("size_bytes"), F.lit(datetime.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("modified_at"),
    )
    records = spark.range(40_000).select(
        (F.col("id") % 40 + 1).alias("file_id"), F.floor(F.col("id") / 40).cast("int").alias("record_no"), F.lit("2024 JAN").alias("cell_1"), F.lit("1.0").alias("cell_2"), F.lit(None).cast("string").alias("cell_3"),
    )
    ledgers = []
    written = type(records).write.fget

    def noted(frame):
        if "ingested_at" in frame.columns:
            ledgers.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return written(frame)

    monkeypatch.setattr(type(records), "write", property(noted))
    root = run_folder(spark, "archive")
    assert archive.archive_landing(spark, files, records, root).files_archived == 40
    assert ledgers and "Repartition 1, false" not in ledgers[0]
    assert archive.read_ledger(spark, root).agg(F.sum("records")).first()[0] == archive.read_archive(spark, root).count() == 40_000
    assert len(archive.read_ledger(spark, root).inputFiles()) == 1
