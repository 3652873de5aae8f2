"""From the landing area to the long monthly dataset, and reports along the way.

The landing area is three tables: ``series_catalog`` (the registry),
``landed_files`` (the folder listing) and ``file_records`` (the CSV records
of each file as text cells). Every function takes a session and the folder
holding those tables and returns a lazy DataFrame; only jobs that must refuse
bad input run a small check first (the names of failing series reach the
driver, nothing else).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.functions import clean_period_text, coerce_numeric, period_to_date
from monthwise.operators import cleaning, deliveries, sequence, vintages
from monthwise.sources import landing
from monthwise.sources.storage import ensure_checkpoint_dir, run_folder
from monthwise.sources.tables import Tables

LONG_COLUMNS = ("date", "series_id", "series_key", "series_name", "value", "unit", "source", "yoy_change", "rolling_3m")
# Records of whole files that one task compares by month.
RECORDS_A_TASK = 1_000_000
STANDARDISED_COLUMNS = ("file_id", "record_no", *LONG_COLUMNS)


class Landing:
    """The derived views of one landing area, built once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = Tables(spark, folder)

    @cached_property
    def catalog(self) -> DataFrame:
        """Every landed file with its profile, computed once.

        One row per landed file, written to the reliable checkpoint folder:
        the checks, the choice of snapshots and the transform all read it
        without aggregating the records again.
        """
        ensure_checkpoint_dir(self.tables.spark)
        records = self.tables.file_records
        return landing.snapshot_catalog(self.tables.landed_files, landing.file_profiles(records)).checkpoint(eager=True)

    @cached_property
    def registry(self) -> DataFrame:
        return self.tables.series_catalog

    @cached_property
    def chosen(self) -> DataFrame:
        return landing.latest_snapshots(self.catalog, self.registry, strict=False)

    def chosen_checked(self) -> DataFrame:
        """The chosen snapshots, after refusing missing series and unusable files."""
        chosen = self.chosen
        landing.require_snapshots(self.registry, chosen)
        landing.require_valid(chosen)
        return chosen

    def data_records(self, files: DataFrame) -> DataFrame:
        """Records of ``files`` from their data start on, cells renamed period and value."""
        records = landing.data_start_records(files, self.tables.file_records)
        return records.select(
            "series_key", "file_id", "record_no", F.col("cell_1").alias("period"), F.col("cell_2").alias("value")
        )

    def monthly(self, files: DataFrame) -> DataFrame:
        return cleaning.keep_monthly_rows(self.data_records(files))

    def numeric(self, files: DataFrame) -> DataFrame:
        return cleaning.keep_numeric_rows(self.monthly(files))

    @cached_property
    def tasks(self) -> int:
        """How many tasks share the records when they are compared by file and month; it grows with the records."""
        records = self.catalog.agg(F.sum("records")).first()[0] or 0
        return max(self.tables.spark.sparkContext.defaultParallelism, -(-records // RECORDS_A_TASK))

    def vintages(self, files: DataFrame | None = None) -> DataFrame:
        """Cleaned rows of ``files``, by default every usable snapshot, each file's rows in one task."""
        return self.numeric(self.usable_snapshots() if files is None else files).repartition(self.tasks, "file_id")

    def usable_snapshots(self) -> DataFrame:
        """Snapshots of registered series with a data start and two columns."""
        registered = landing.registered_snapshots(self.catalog, self.registry)
        return registered.where(F.col("data_start").isNotNull() & ~F.col("too_wide"))


def snapshot_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with its key, run time and whether it is a snapshot."""
    return Landing(spark, folder).catalog.select("file_id", "series_key", "snapshot_ts", "is_snapshot")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered series the snapshot with the newest modification time.

    Refuses to run, naming them, when registered series have no snapshot.
    """
    area = Landing(spark, folder)
    chosen = area.chosen
    landing.require_snapshots(area.registry, chosen)
    return chosen.select("series_key", "file_id", "path", "modified_at", "snapshot_ts")


def scan_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the chosen snapshots as unchanged period and value text."""
    area = Landing(spark, folder)
    records = landing.records_of(area.chosen, area.tables.file_records)
    return records.select(
        "series_key", "file_id", "record_no", F.col("cell_1").alias("period"), F.col("cell_2").alias("value")
    )


def skip_preamble(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every snapshot from its first period-like record on; snapshots without one are listed apart."""
    return records_after_preamble(spark, folder, run_folder(spark, "rejected-files"))


def records_after_preamble(spark: SparkSession, folder: str, rejected: str) -> DataFrame:
    """As :func:`skip_preamble`, with the snapshots without such a record, and the reason, in a table at ``rejected``."""
    area = Landing(spark, folder)
    snaps = landing.snapshots(area.catalog)
    refused = snaps.where(F.col("data_start").isNull()).select("file_id", "file_name", "series_key", F.lit(landing.NO_DATA_START).alias("reason"))
    refused.write.mode("overwrite").parquet(rejected)
    return area.data_records(snaps).select("file_id", "record_no", "period", "value")


def check_raw_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots with a filled third column, and how many records fill it."""
    snaps = landing.snapshots(Landing(spark, folder).catalog)
    return snaps.where("too_wide").select(
        "file_id", "file_name", "series_key", F.col("filled_records").cast("bigint").alias("filled_records")
    )


def clean_period_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's period text with white space normalised."""
    records = Tables(spark, folder).file_records
    return records.select("file_id", "record_no", clean_period_text(F.col("cell_1")).alias("period_clean"))


def period_to_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's period parsed to the first of its month, or null."""
    records = Tables(spark, folder).file_records
    return records.select("file_id", "record_no", period_to_date(F.col("cell_1")).alias("date"))


def coerce_numeric_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's value text read under the strict number grammar, or null."""
    records = Tables(spark, folder).file_records
    return records.select("file_id", "record_no", coerce_numeric(F.col("cell_2")).alias("value"))


def keep_monthly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of chosen snapshots whose period is a month."""
    area = Landing(spark, folder)
    return area.monthly(area.chosen)


def keep_numeric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows of chosen snapshots whose value is a number."""
    area = Landing(spark, folder)
    return area.numeric(area.chosen)


def attach_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric monthly rows labelled with the registry's metadata."""
    area = Landing(spark, folder)
    return cleaning.attach_metadata(area.numeric(area.chosen), area.registry)


def _featured(area: Landing, files: DataFrame, group: str) -> DataFrame:
    """Numeric rows of ``files`` with row features, each group being one file's rows."""
    rows = area.numeric(files)
    largest_file = files.agg(F.max("records")).first()[0]
    return sequence.with_row_features(rows, group=(group,), order=("date", "record_no"), size_bound=int(largest_file or 0))


def yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric rows with the change against twelve rows earlier in the series."""
    area = Landing(spark, folder)
    featured = _featured(area, area.chosen, "series_key")
    return featured.select("series_key", "file_id", "record_no", "date", "value", "yoy_change")


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric rows with the mean of the value and the two before it."""
    area = Landing(spark, folder)
    featured = _featured(area, area.chosen, "series_key")
    return featured.select("series_key", "file_id", "record_no", "date", "value", "rolling_3m")


def long_rows(area: Landing) -> DataFrame:
    """The long dataset with ``record_no`` kept for ordering; refuses bad input."""
    chosen = area.chosen_checked()
    featured = _featured(area, chosen, "series_key")
    return cleaning.attach_metadata(featured, area.registry).select(*LONG_COLUMNS, "record_no")


def snapshots_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """The long monthly dataset: newest snapshot per series, cleaned and featured.

    Rows come in series, date and record order, the order the dataset is
    written in.
    """
    return long_rows(Landing(spark, folder)).orderBy("series_key", "date", "record_no").select(*LONG_COLUMNS)


def standardise(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable snapshot cleaned and featured on its own: the vintage history."""
    area = Landing(spark, folder)
    featured = _featured(area, area.usable_snapshots(), "file_id")
    return cleaning.attach_metadata(featured, area.registry).select(*STANDARDISED_COLUMNS)


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span, missing months and repeats of each series' chosen snapshot."""
    area = Landing(spark, folder)
    return vintages.coverage(area.numeric(area.chosen))


def _vintages(area: Landing, files: DataFrame) -> DataFrame:
    """Cleaned rows of numbered ``files``, each with its file's ``vintage``."""
    return area.vintages(files).join(landing.sent_to_records(files.select("file_id", "vintage")), "file_id", "inner")


def vintage_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's value moved across the snapshots that published it."""
    area = Landing(spark, folder)
    return vintages.revisions(_vintages(area, vintages.numbered(area.usable_snapshots())), area.tasks)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Months added, dropped and revised between each series' last two snapshots.

    Snapshots without any clean row are passed over. A series' older snapshots are
    therefore read only if one of its last two has none.
    """
    area = Landing(spark, folder)
    numbered = vintages.numbered(area.usable_snapshots())
    files = numbered.withColumn("newer", F.max("vintage").over(Window.partitionBy("series_key")) - F.col("vintage")).checkpoint()
    days = vintages.first_per_date(_vintages(area, files.where("newer < 2"))).checkpoint()
    found = days.groupBy("series_key").agg(F.countDistinct("file_id").alias("files")).where("files = 2")
    older = files.where("newer >= 2").join(found, "series_key", "left_anti").checkpoint()
    if not older.isEmpty():
        days = days.unionByName(vintages.first_per_date(_vintages(area, older)).checkpoint())
    return vintages.changes(days)


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, records kept and dropped at each cleaning step."""
    area = Landing(spark, folder)
    snaps = landing.snapshots(area.catalog)
    return vintages.quality_report(snaps, area.data_records(snaps), area.tasks)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of chosen snapshots that cleaning drops, with the reason."""
    return bad_records(Landing(spark, folder))


def bad_records(area: Landing) -> DataFrame:
    dropped = cleaning.drop_reason(area.data_records(area.chosen)).where(F.col("reason").isNotNull())
    return dropped.select("series_key", "file_id", "record_no", "period", "value", "reason")


def registry_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Registered keys and delivering keys side by side, with snapshot counts."""
    area = Landing(spark, folder)
    return vintages.reconcile(area.registry, landing.snapshots(area.catalog), area.chosen)


def fetch_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract run and series, whether a delivery arrived and the last status."""
    tables = Tables(spark, folder)
    return deliveries.run_status(tables.fetch_attempts, tables.series_catalog)
