"""The per-run delivery status, kept current while fetch attempts stream in.

Attempts are de-duplicated on ``attempt_id`` in the stream's state, so a
copy arriving in a later batch counts once, then aggregated per run and
series. The aggregate runs in complete mode: every batch emits the whole
status table, which is written as a new version. After a restart the state
store restores both the seen attempt ids and the aggregates from the
checkpoint, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from monthwise.operators import deliveries
from monthwise.streaming import versions

PER_RUN = StructType(
    [
        StructField("run_stamp", StringType(), True),
        StructField("series_key", StringType(), True),
        StructField("attempts", LongType(), True),
        StructField("delivered", BooleanType(), True),
        StructField("last_status", IntegerType(), True),
    ]
)


def per_run_counts(attempts: DataFrame) -> DataFrame:
    """Streaming aggregate per (run_stamp, series_key) over distinct attempts."""
    delivered = (F.col("status_code") == 200) & F.col("file_id").isNotNull()
    return (
        attempts.dropDuplicates(["attempt_id"])
        .groupBy(*deliveries.RUN_KEY)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.coalesce(F.max(delivered), F.lit(False)).alias("delivered"),
            F.max_by("status_code", F.struct("requested_at", "attempt_id")).cast("int").alias("last_status"),
        )
    )


def start(attempts: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start keeping the status table at ``table`` from the ``attempts`` stream."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch.select(*PER_RUN.fieldNames()), table, batch_id)

    return (
        per_run_counts(attempts)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_status(spark: SparkSession, table: str, series_catalog: DataFrame) -> DataFrame:
    """The current status table with ``registered`` from the registry."""
    return deliveries.with_registered(versions.read_latest(spark, table, PER_RUN), series_catalog)
