"""The raw archive: every landed snapshot's records, kept by series and run stamp.

The archive is two folders under one root:

``records/``
    the cells of every archived file, partitioned by ``snapshot_date`` and
    tagged with the ``ingest_id`` of the run that wrote them;
``ingests/``
    the ledger: one row per archived file, written by an ingest only after
    its records were committed.

An ingest archives only snapshots whose ``file_id`` is not in the ledger,
appends their records, then appends its ledger rows. Readers keep only
records of ingests found in the ledger, so an ingest stopped before its
ledger write leaves nothing visible, and running it again archives those
files once. A series with no delivery, or one bad file, never stops the
others: each file stands on its own.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from monthwise.sources import landing
from monthwise.sources.storage import ensure_checkpoint_dir

ARCHIVE_COLUMNS = ("series_key", "snapshot_ts", "snapshot_date", "file_id", "record_no", "cell_1", "cell_2", "cell_3")

RECORDS = StructType(
    [
        StructField("series_key", StringType(), True),
        StructField("snapshot_ts", TimestampNTZType(), True),
        StructField("file_id", LongType(), True),
        StructField("record_no", IntegerType(), True),
        StructField("cell_1", StringType(), True),
        StructField("cell_2", StringType(), True),
        StructField("cell_3", StringType(), True),
        StructField("ingest_id", StringType(), True),
        StructField("snapshot_date", DateType(), True),
    ]
)

LEDGER = StructType(
    [
        StructField("ingest_id", StringType(), False),
        StructField("file_id", LongType(), False),
        StructField("series_key", StringType(), True),
        StructField("snapshot_date", DateType(), True),
        StructField("records", LongType(), True),
        StructField("ingested_at", TimestampNTZType(), True),
    ]
)

def records_path(root: str) -> str:
    return f"{root.rstrip('/')}/records"


def ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/ingests"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Committed ledger rows; empty before the first ingest."""
    path = ledger_path(root)
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived records of committed ingests, in the archive's columns.

    The semi-join is on ``ingest_id``, whose distinct values number the
    ingests run, so the ledger side is small and the records aren't moved.
    """
    path = records_path(root)
    if not _exists(spark, path):
        return spark.createDataFrame([], RECORDS).select(*ARCHIVE_COLUMNS)
    records = spark.read.schema(RECORDS).parquet(path)
    committed = read_ledger(spark, root).select("ingest_id").distinct()
    return records.join(F.broadcast(committed), "ingest_id", "left_semi").select(*ARCHIVE_COLUMNS)


def snapshot_files(landed_files: DataFrame, file_records: DataFrame) -> DataFrame:
    """Landed files that count as snapshots, registered or not, with key and stamp."""
    catalog = landing.snapshot_catalog(landed_files, landing.file_profiles(file_records))
    return landing.snapshots(catalog).select("file_id", "series_key", "snapshot_ts")


@dataclass(frozen=True)
class IngestOutcome:
    ingest_id: str
    files_archived: int


def ingest(spark: SparkSession, snapshots: DataFrame, file_records: DataFrame, root: str) -> IngestOutcome:
    """Archive the ``snapshots`` (file_id, series_key, snapshot_ts) not archived yet.

    Files already in the ledger are skipped, so repeating an ingest, or
    ingesting a superset of the landing data, adds only new files. The new
    files are checkpointed first so the record write and the ledger write
    see the same set even if the ledger changes in between.
    """
    ensure_checkpoint_dir(spark)
    ingest_id = uuid.uuid4().hex
    archived = read_ledger(spark, root).select("file_id")
    new_files = (
        snapshots.join(archived, "file_id", "left_anti")
        .dropDuplicates(["file_id"])
        .withColumn("snapshot_date", F.to_date("snapshot_ts"))
        .checkpoint(eager=True)
    )
    if new_files.isEmpty():
        return IngestOutcome(ingest_id, 0)
    records = file_records.join(landing.sent_to_records(new_files), "file_id").select(
        "series_key",
        "snapshot_ts",
        "file_id",
        "record_no",
        "cell_1",
        "cell_2",
        "cell_3",
        F.lit(ingest_id).alias("ingest_id"),
        "snapshot_date",
    )
    # Range partitioning gives each task a contiguous run of dates, so each
    # date folder gets few files, while a date holding most files still
    # spreads over several tasks by file_id.
    (
        records.repartitionByRange("snapshot_date", "file_id")
        .sortWithinPartitions("snapshot_date", "file_id", "record_no")
        .write.mode("append")
        .partitionBy("snapshot_date")
        .parquet(records_path(root))
    )
    counts = file_records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    ledger = new_files.join(counts, "file_id", "left").select(
        F.lit(ingest_id).alias("ingest_id"),
        "file_id",
        "series_key",
        "snapshot_date",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.localtimestamp().alias("ingested_at"),
    )
    # One file per ingest: its rename is the ingest's atomic commit, so a stop
    # never leaves some of an ingest's files ledgered and others not. The
    # ledger holds one small row per file, not the records. The rows are shuffled
    # to that one task; coalesce would also have it count all records.
    ledger.repartition(1).write.mode("append").parquet(ledger_path(root))
    return IngestOutcome(ingest_id, new_files.count())


def archive_landing(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, root: str) -> IngestOutcome:
    """Ingest every snapshot of a landing area into the archive at ``root``."""
    return ingest(spark, snapshot_files(landed_files, file_records), file_records, root)


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest and series: files and records archived.

    The per-run status of the archive: a series that delivered nothing new
    simply has no row for that ingest, and no other series waits on it.
    """
    ledger = read_ledger(spark, root)
    return ledger.groupBy("ingest_id", "series_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("files_archived"),
        F.sum("records").cast("bigint").alias("records_archived"),
    )


def run_status_path(root: str) -> str:
    return f"{root.rstrip('/')}/run_status"


def write_run_status(status: DataFrame, root: str) -> None:
    """Replace the archive's per-run delivery status (from the fetch log) with ``status``."""
    status.write.mode("overwrite").parquet(run_status_path(root))
