"""Archiving the landing area: every snapshot's records, kept once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators import deliveries
from monthwise.sinks import archive
from monthwise.sources.storage import run_folder
from monthwise.sources.tables import Tables


def archive_into(spark: SparkSession, folder: str, root: str) -> archive.IngestOutcome:
    """Ingest the landing area of ``folder`` into the archive at ``root``.

    Adds only files not archived yet, then replaces the archive's per-run
    delivery status from the fetch log, so a failed download shows there
    while every other series is archived.
    """
    tables = Tables(spark, folder)
    outcome = archive.archive_landing(spark, tables.landed_files, tables.file_records, root)
    archive.write_run_status(deliveries.run_status(tables.fetch_attempts, tables.series_catalog), root)
    return outcome


def archive_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every snapshot of the landing area and return the archive."""
    root = run_folder(spark, "archive")
    archive_into(spark, folder, root)
    return archive.read_archive(spark, root)
