"""The stream jobs' per-batch steps, driven directly with made-up landings."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from monthwise.errors import SeriesInputError
from monthwise.sinks import archive
from monthwise.sources.storage import run_folder
from monthwise.streaming import fetch_status, long_stream, versions
from tests.oracle import normalise

TS = datetime.datetime
FILES = "file_id long, path string, file_name string, size_bytes long, modified_at timestamp_ntz"
RECORDS = "file_id long, record_no int, cell_1 string, cell_2 string, cell_3 string"


def _registry(spark):
    # Made-up registry of one series.
    return spark.createDataFrame(
        [("cpi", "D7G7", "Consumer prices", "percent", "Office", "cpi", "https://example.invalid/cpi", TS(2024, 1, 1))],
        "series_key string, series_id string, series_name string, unit string, source string, file_prefix string, "
        "source_url string, added_at timestamp_ntz",
    )


def _landing(spark):
    # Made-up snapshots of one series: an older one (file 1) and a newer, revised one (file 2).
    files = spark.createDataFrame(
        [
            (1, "/l/cpi_20240101_000000.csv", "cpi_20240101_000000.csv", 1, TS(2024, 1, 1)),
            (2, "/l/cpi_20240201_000000.csv", "cpi_20240201_000000.csv", 1, TS(2024, 2, 1)),
        ],
        FILES,
    )
    rows = [(1, 0, "Title", "Consumer prices", None)]
    rows += [(1, i + 1, f"2020 {m}", str(1.0 + i), None) for i, m in enumerate(["JAN", "FEB", "MAR"])]
    rows += [(2, 0, "Title", "Consumer prices", None)]
    rows += [(2, i + 1, f"2020 {m}", str(2.0 + i), None) for i, m in enumerate(["JAN", "FEB", "MAR", "APR"])]
    return files, spark.createDataFrame(rows, RECORDS)


def _values(spark, root):
    return [(r.date.isoformat(), r.value, r.rolling_3m) for r in long_stream.read_long(spark, root).collect()]


def test_newer_snapshot_replaces_and_older_one_is_ignored(spark):
    files, records = _landing(spark)
    registry = _registry(spark)
    root = run_folder(spark, "long-stream")
    newer = files.where("file_id = 2")
    older = files.where("file_id = 1")
    long_stream.update(spark, newer, 0, records, registry, root)
    long_stream.update(spark, older, 1, records, registry, root)
    assert [v[1] for v in _values(spark, root)] == [2.0, 3.0, 4.0, 5.0]
    assert _values(spark, root)[2][2] == 3.0


def test_replayed_batch_changes_nothing(spark):
    files, records = _landing(spark)
    registry = _registry(spark)
    root = run_folder(spark, "long-stream")
    long_stream.update(spark, files.where("file_id = 1"), 0, records, registry, root)
    long_stream.update(spark, files.where("file_id = 2"), 1, records, registry, root)
    once = _values(spark, root)
    long_stream.update(spark, files.where("file_id = 2"), 1, records, registry, root)
    assert _values(spark, root) == once
    assert versions.finished_versions(spark, long_stream.chosen_root(root)) == [0, 1]


def test_an_unusable_snapshot_matters_only_while_it_is_chosen(spark):
    files, records = _landing(spark)
    registry = _registry(spark)
    root = run_folder(spark, "long-stream")
    # Made-up damage: the older snapshot has a third column.
    damaged = records.withColumn("cell_3", F.when(F.col("file_id") == 1, "x").otherwise(F.col("cell_3")))
    long_stream.update(spark, files.where("file_id = 1"), 0, damaged, registry, root)
    with pytest.raises(SeriesInputError, match="cpi"):
        long_stream.read_long(spark, root)
    long_stream.update(spark, files.where("file_id = 2"), 1, damaged, registry, root)
    whole = run_folder(spark, "long-stream")
    long_stream.update(spark, files, 0, damaged, registry, whole)
    assert _values(spark, root) == _values(spark, whole) and len(_values(spark, root)) == 4


def test_archive_ingest_of_a_replayed_batch_adds_nothing(spark):
    files, records = _landing(spark)
    root = run_folder(spark, "archive")
    snaps = archive.snapshot_files(files, records)
    archive.ingest(spark, snaps, records, root)
    again = archive.ingest(spark, snaps, records, root)
    assert again.files_archived == 0
    assert archive.read_archive(spark, root).count() == records.count()


def test_fetch_status_counts_copies_once(spark):
    # Made-up fetch log: attempt 2 logged twice, a failed retry, and an unregistered key.
    rows = [
        (1, "20240101_000000", "cpi", TS(2024, 1, 1, 0, 0, 1), 500, 0, "timeout", None),
        (2, "20240101_000000", "cpi", TS(2024, 1, 1, 0, 0, 5), 200, 10, None, 7),
        (2, "20240101_000000", "cpi", TS(2024, 1, 1, 0, 0, 5), 200, 10, None, 7),
        (3, "20240101_000000", "old", TS(2024, 1, 1, 0, 0, 2), 404, 0, "gone", None),
    ]
    attempts = spark.createDataFrame(
        rows,
        "attempt_id long, run_stamp string, series_key string, requested_at timestamp_ntz, status_code int, "
        "bytes_received long, error_text string, file_id long",
    )
    table = run_folder(spark, "fetch-status")
    versions.write_version(fetch_status.per_run_counts(attempts), table, 0)
    got = sorted(normalise(fetch_status.read_status(spark, table, _registry(spark)).collect()))
    assert got == [
        ("20240101_000000", "cpi", 2, True, 200, True),
        ("20240101_000000", "old", 1, False, 404, False),
    ]


def test_rows_are_stored_by_batch_not_by_file(spark):
    """However many series a batch brings, it adds one folder; a snapshot that arrives again keeps its rows once."""
    files, records = _landing(spark)
    root = run_folder(spark, "long-stream")
    for batch in range(2):
        long_stream.update(spark, files, batch, records, _registry(spark), root)
    folders = {path.split("/rows/")[1].split("/")[0] for path in spark.read.parquet(long_stream.rows_root(root)).inputFiles()}
    assert folders <= {"batch=0", "batch=1"}
    assert [v[1] for v in _values(spark, root)] == [2.0, 3.0, 4.0, 5.0]
