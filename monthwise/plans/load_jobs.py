"""Jobs that write: the long dataset, the star, its copies and its views.

Outputs go to folders the caller names. The query functions, which take
only a session and the input folder, write to a fresh folder under the
session's checkpoint folder (``spark.checkpoint.dir``), the shared storage
a cluster names for such state, and return what they wrote read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from monthwise.errors import StarNotLoadedError
from monthwise.functions.numbers import coerce_numeric, fits_storage_decimal, null_non_finite
from monthwise.operators import analysis, star
from monthwise.plans import landing_reports, long_reports
from monthwise.sinks import fact_layout, jdbc, long_csv, star_refresh, star_store, views
from monthwise.sources.long_csv import read_long_csv
from monthwise.sources.storage import run_folder

ROW_COUNTS = StructType([StructField("output_name", StringType(), False), StructField("rows_written", LongType(), False)])
VIEW_COUNTS = StructType([StructField("view_name", StringType(), False), StructField("row_count", LongType(), False)])


def write_long_dataset(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Transform the landing area in ``folder`` and write the long dataset to ``path``.

    Records that cleaning drops go to ``<path>-quarantine``, with the reason, and the
    number of rows written to ``<path>-counts``. Returns the rows, which are computed once.
    """
    area = landing_reports.Landing(spark, folder)
    rows = landing_reports.long_rows(area).checkpoint()
    long_csv.write_long_csv(rows, path)
    landing_reports.bad_records(area).write.mode("overwrite").parquet(f"{path}-quarantine")
    spark.createDataFrame([("long_dataset", rows.count())], ROW_COUNTS).write.mode("overwrite").parquet(f"{path}-counts")
    return rows


def snapshots_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long dataset and return its rows, in the order they were written in."""
    rows = write_long_dataset(spark, folder, run_folder(spark, "long-dataset"))
    return rows.orderBy(*long_csv.LINE_ORDER).select(*landing_reports.LONG_COLUMNS)


def read_long_dataset(spark: SparkSession, path: str) -> DataFrame:
    """The long dataset at ``path`` typed back, in line order."""
    return long_csv.type_long_lines(read_long_csv(spark, path))


def load_long_dataset(spark: SparkSession, path: str, target: str) -> star_store.LoadOutcome:
    """Load the long dataset CSV at ``path`` into the star under ``target``."""
    return _load_lines(spark, read_long_csv(spark, path), target)


def _load_lines(spark: SparkSession, lines: DataFrame, target: str) -> star_store.LoadOutcome:
    """Load long dataset lines; those without a key or a date go to ``<target>-quarantine`` first."""
    star.quarantine_long_rows(lines).write.mode("overwrite").parquet(f"{target}-quarantine")
    return star_store.load_star(spark, star.keep_keyed_rows(lines), target)


def load_long_extract(spark: SparkSession, folder: str, target: str) -> star_store.LoadOutcome:
    """Load the ``long_extract`` table of ``folder`` into the star under ``target``."""
    return _load_lines(spark, long_reports.long_lines(spark, folder), target)


def write_long_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long dataset as CSV and return it read back and typed."""
    path = run_folder(spark, "long-dataset")
    write_long_dataset(spark, folder, path)
    return read_long_dataset(spark, path)


def long_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``long_extract`` into a validated star; one row per table with its counts."""
    return load_long_extract(spark, folder, run_folder(spark, "star")).report(spark)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by the transform (the long dataset) and by the load, per output."""
    path = run_folder(spark, "long-dataset")
    write_long_dataset(spark, folder, path)
    outcome = load_long_extract(spark, folder, run_folder(spark, "star"))
    loaded = spark.createDataFrame([(name, outcome.rows_written(name)) for name in star_store.LOAD_ORDER], ROW_COUNTS)
    return spark.read.schema(ROW_COUNTS).parquet(f"{path}-counts").unionByName(loaded)


def loaded_star(spark: SparkSession, outcome: star_store.LoadOutcome, target: str) -> star.Star:
    """The star just written under ``target``; a refused load fails the job with its reason."""
    if not outcome.written:
        raise StarNotLoadedError(target, outcome.refusal())
    return star_store.read_star(spark, target)


def replace_star(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load ``long_extract`` into ``target`` and return the fact read back.

    Every table of ``target`` is replaced, whatever an earlier or stopped
    load left there; a refused load fails the job and leaves it unchanged.
    """
    loaded = loaded_star(spark, load_long_extract(spark, folder, target), target)
    return loaded.fact_series_values


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``long_extract``, publish the four views, and count each view by SQL."""
    target = run_folder(spark, "star")
    loaded = loaded_star(spark, load_long_extract(spark, folder, target), target)
    names = views.register_views(loaded, long_reports.pairs_of(spark, folder))
    counts = [(name, spark.sql(f"SELECT count(*) AS n FROM {name}").first().n) for name in names]
    return spark.createDataFrame(counts, VIEW_COUNTS)


def storable_growth(lines: DataFrame, quarantine: str) -> DataFrame:
    """Lines whose year-on-year change is null where it is too large to store.

    Those changes are written to ``quarantine``, unrounded, with series and date.
    """
    change = null_non_finite(coerce_numeric(F.col("yoy_change")))
    too_large = star.with_date_id(lines).where(~fits_storage_decimal(change))
    too_large.select("series_key", F.col("date_id").alias("date"), change.alias("yoy_change")).write.parquet(quarantine)
    return lines.withColumn("yoy_change", F.when(fits_storage_decimal(change), F.col("yoy_change")))


def landing_to_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """From landed files to the largest divergences per pair.

    Transform and write the long dataset, read it back, load and check the
    star, publish the views, and answer from ``vw_biggest_gaps``. Over a base
    close to zero a year-on-year change can be too large to store. It is
    loaded as null, like the infinity over a base of zero, and listed in
    ``<star folder>-too-large``.
    """
    path = run_folder(spark, "long-dataset")
    write_long_dataset(spark, folder, path)
    target = run_folder(spark, "star")
    storable = storable_growth(read_long_csv(spark, path), f"{target}-too-large").checkpoint()
    loaded = loaded_star(spark, _load_lines(spark, storable, target), target)
    views.register_views(loaded, long_reports.pairs_of(spark, folder))
    return analysis.order_biggest_gaps(spark.table("vw_biggest_gaps"))


def refresh_from_landing(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Bring the star under ``target`` up to date with the newest snapshots; returns the log of changed values.

    Year-on-year changes too large to store are null, as in :func:`landing_to_gaps`.
    """
    path = run_folder(spark, "long-dataset")
    write_long_dataset(spark, folder, path)
    storable = storable_growth(read_long_csv(spark, path), f"{path}-too-large").checkpoint()
    return star_refresh.refresh_star(spark, star.keep_keyed_rows(storable), target)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the star of the delivered long dataset from the landed files; every value added, revised or removed.

    The delivered star is stored as it is, since a refresh also mends rows that a load would refuse.
    """
    target = run_folder(spark, "star")
    for name, table in long_reports.star_of(spark, folder).tables().items():
        path = star_store.table_path(target, name)
        if name == star_refresh.FACT:
            fact_layout.write_fact_layout(table, path)
        else:
            table.write.parquet(path)
    return refresh_from_landing(spark, folder, target)


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """The newly transformed long dataset and the delivered ``long_extract``, stacked by column name.

    Every row of both stays, also repeats and lines without a key or a date.
    """
    earlier = long_reports.long_lines(spark, folder).select(*long_csv.typed_fields())
    return landing_reports.long_rows(landing_reports.Landing(spark, folder)).drop("record_no").unionByName(earlier)


def layout_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by year and sorted by series and date; read it back."""
    path = run_folder(spark, "fact-by-year")
    fact_layout.write_fact_layout(long_reports.star_of(spark, folder).fact_series_values, path)
    return fact_layout.read_fact_layout(spark, path)


def deliver_star_jdbc(spark: SparkSession, folder: str, url: str, properties: dict[str, str]) -> star_store.LoadOutcome:
    """Check the star of ``long_extract`` and, when clean, replace the database's tables.

    Each table is truncated and refilled, dimensions first, so the table
    definitions made by the database owner stay. A refused load sends nothing.
    """
    checked = star_store.check_star(spark, long_reports.kept_lines(spark, folder))
    if checked.clean:
        jdbc.write_star_jdbc(checked.staged, url, properties)
    return star_store.LoadOutcome(checked.counts, checked.overflow, checked.clean)
