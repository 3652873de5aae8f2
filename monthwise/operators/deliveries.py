"""Delivery status of the extract runs, from the log of download attempts.

A failed download of one series never stops the others, so the log is the
only place a missing delivery shows. Attempts may be logged more than once;
copies share their ``attempt_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_KEY = ("run_stamp", "series_key")


def run_status(attempts: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Per (run_stamp, series_key): attempts, delivered, last status, registered.

    One aggregation keyed by run and series, combined map-side. The last
    status is that of the greatest (requested_at, attempt_id); copies of an
    attempt carry the same status, so they cannot change it.
    """
    delivered = (F.col("status_code") == 200) & F.col("file_id").isNotNull()
    per_run = attempts.groupBy(*RUN_KEY).agg(
        F.countDistinct("attempt_id").alias("attempts"),
        F.coalesce(F.max(delivered), F.lit(False)).alias("delivered"),
        F.max_by("status_code", F.struct("requested_at", "attempt_id")).alias("last_status"),
    )
    return with_registered(per_run, series_catalog)


def with_registered(per_run: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Add ``registered``: whether the key equals a registry key exactly."""
    keys = series_catalog.select("series_key").where(F.col("series_key").isNotNull()).distinct()
    flagged = per_run.join(keys.withColumn("registered", F.lit(True)), "series_key", "left")
    return flagged.select(
        "run_stamp",
        "series_key",
        F.col("attempts").cast("bigint").alias("attempts"),
        "delivered",
        F.col("last_status").cast("int").alias("last_status"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )
