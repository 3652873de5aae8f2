"""The long dataset kept current as snapshot files land.

Two outputs under one root:

``chosen/``
    the chosen snapshot of each registered series, one version per
    micro-batch (:mod:`monthwise.streaming.versions`);
``rows/``
    the long rows of every snapshot that was ever chosen, one version per
    micro-batch that chose any. A chosen snapshot names the batch that wrote its rows.

Each batch compares the newest registered snapshot it brings for a series
with the current choice (greatest modified_at, ties to the greatest path).
When the new one wins, the series' rows are built from that file alone, as
the batch transform builds them, and written with those of the batch's other
winners; then the new choice is written as the batch's version. The dataset is the
rows whose file is chosen in the newest finished version, so readers see
either the old or the new rows of a series, never a mix, and a batch
replayed after a restart rewrites the same versions.

A chosen snapshot that cannot be transformed gets no rows. It fails a reader only as
long as no later snapshot replaces it, so the result doesn't depend on the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from monthwise.operators import cleaning, sequence
from monthwise.sources import landing
from monthwise.sources.storage import ensure_checkpoint_dir
from monthwise.streaming import versions

LONG_COLUMNS = ("date", "series_id", "series_key", "series_name", "value", "unit", "source", "yoy_change", "rolling_3m")

CHOSEN = StructType(
    [
        StructField("series_key", StringType(), True),
        StructField("file_id", LongType(), True),
        StructField("path", StringType(), True),
        StructField("file_name", StringType(), True),
        StructField("modified_at", TimestampNTZType(), True),
        StructField("data_start", IntegerType(), True),
        StructField("too_wide", BooleanType(), True),
        StructField("batch", LongType(), True),
    ]
)

ROWS = StructType(
    [
        StructField("date", DateType(), True),
        StructField("series_id", StringType(), True),
        StructField("series_key", StringType(), True),
        StructField("series_name", StringType(), True),
        StructField("value", DoubleType(), True),
        StructField("unit", StringType(), True),
        StructField("source", StringType(), True),
        StructField("yoy_change", DoubleType(), True),
        StructField("rolling_3m", DoubleType(), True),
        StructField("record_no", IntegerType(), True),
        StructField("file_id", LongType(), True),
    ]
)

# Rows read back also have the batch that wrote them, from the name of its folder.
STORED_ROWS = StructType([*ROWS.fields, StructField("batch", LongType(), True)])


def chosen_root(root: str) -> str:
    return f"{root.rstrip('/')}/chosen"


def rows_root(root: str) -> str:
    return f"{root.rstrip('/')}/rows"


def long_rows_of(files: DataFrame, file_records: DataFrame, series_catalog: DataFrame, largest_file: int | None = None) -> DataFrame:
    """Long rows of the given snapshot files, each series from its one file.

    ``files`` carries series_key, file_id and data_start; the steps are those
    of the batch transform: data start, monthly periods, numeric values,
    row features per series, registry labels. No file has more than
    ``largest_file`` records, if given.
    """
    records = landing.data_start_records(files, file_records).select(
        "series_key", "file_id", "record_no", F.col("cell_1").alias("period"), F.col("cell_2").alias("value")
    )
    numeric = cleaning.keep_numeric_rows(cleaning.keep_monthly_rows(records))
    featured = sequence.with_row_features(numeric, group=("series_key",), order=("date", "record_no"), size_bound=largest_file)
    return cleaning.attach_metadata(featured, series_catalog).select(*ROWS.fieldNames())


def update(spark: SparkSession, batch: DataFrame, batch_id: int, file_records: DataFrame, series_catalog: DataFrame, root: str) -> None:
    """Apply one batch of landed files to the dataset under ``root``."""
    ensure_checkpoint_dir(spark)
    previous = versions.read_latest(spark, chosen_root(root), CHOSEN, before=batch_id)
    files = batch.select("file_id", "path", "file_name", "modified_at")
    records = landing.only_records_of(files, file_records)
    catalog = landing.snapshot_catalog(files, landing.file_profiles(records)).checkpoint()
    arrived = landing.registered_snapshots(catalog, series_catalog).withColumn("batch", F.lit(batch_id).cast("bigint")).select(*CHOSEN.fieldNames())
    chosen = landing.choose_latest(previous.unionByName(arrived)).select(*CHOSEN.fieldNames()).checkpoint(eager=True)
    usable = chosen.where((F.col("batch") == batch_id) & F.col("data_start").isNotNull() & ~F.col("too_wide"))
    if not usable.isEmpty():
        largest_file = catalog.agg(F.max("records")).first()[0]
        versions.write_version(long_rows_of(usable, records, series_catalog, largest_file), rows_root(root), batch_id)
    versions.write_version(chosen, chosen_root(root), batch_id)


def start(
    landed: DataFrame, file_records: DataFrame, series_catalog: DataFrame, root: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Start maintaining the long dataset at ``root`` from the ``landed`` stream."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        update(batch.sparkSession, batch, batch_id, file_records, series_catalog, root)

    return (
        landed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_long(spark: SparkSession, root: str) -> DataFrame:
    """The maintained long dataset in series, date and record order.

    The chosen table is one row per series. Batches whose snapshots are all
    superseded are skipped by dynamic partition pruning.
    """
    chosen = versions.read_latest(spark, chosen_root(root), CHOSEN)
    if chosen.isEmpty():
        return spark.createDataFrame([], ROWS).select(*LONG_COLUMNS)
    landing.require_valid(chosen)
    rows = spark.read.schema(STORED_ROWS).parquet(rows_root(root))
    kept = rows.join(landing.sent_to_records(chosen.select("batch", "file_id")), ["batch", "file_id"], "left_semi")
    return kept.orderBy("series_key", "date", "record_no").select(*LONG_COLUMNS)
