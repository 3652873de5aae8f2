"""The landing area: which landed files are snapshots, and which one counts.

A snapshot is a file named ``<series_key>_<yyyyMMdd_HHmmss>.csv`` with at
least one record. Each series uses only its newest snapshot, "newest" meaning
the greatest modification time (ties to the greatest path), not the stamp in
the name. Keys are matched exactly, so series ``a`` never takes files of
``a_b``.

Records are the table ``file_id, record_no, cell_1, cell_2, cell_3``: either
given as a table or produced by :func:`read_snapshot_files` from real CSV
files. Per-file facts come from one aggregation over the records, so the
large table is scanned once and only one small row per file is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.errors import SeriesInputError
from monthwise.functions import snapshot_key, snapshot_ts, strip_blank
from monthwise.schemas import RAW_CSV
from monthwise.sources.storage import ensure_checkpoint_dir

# Records searched for the first data row, as in the original pipeline.
MAX_PREAMBLE = 200

NO_DATA_START = "no data row in first 200 records"
TOO_WIDE = "more than two columns"

# Up to so many files are sent to all tasks that read records; beyond it the records are shuffled to them.
# With its data start, a file takes about 50 bytes there.
FEW_FILES = 5_000_000


def looks_like_data_row(cell_1: Column) -> Column:
    """A first cell that, stripped, has 8 or more characters and starts with 4 digits."""
    clean = strip_blank(cell_1)
    return cell_1.isNotNull() & (F.length(clean) >= 8) & clean.rlike("^[0-9]{4}")


def file_profiles(file_records: DataFrame, max_preamble: int = MAX_PREAMBLE) -> DataFrame:
    """One row per file: record count, filled third cells and data start.

    ``data_start`` is the first record_no below ``max_preamble`` whose first
    cell looks like a period, or null. The aggregation combines map-side, so
    a file with many records costs one partial row per task.
    """
    return file_records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("cell_3").alias("filled_records"),
        F.min(F.when((F.col("record_no") < max_preamble) & looks_like_data_row(F.col("cell_1")), F.col("record_no"))).alias(
            "data_start"
        ),
    )


def snapshot_catalog(landed_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every landed file with its key, run time, snapshot flag and profile.

    Columns: file_id, path, file_name, modified_at, series_key, snapshot_ts,
    is_snapshot, records, filled_records, data_start, too_wide.
    """
    named = landed_files.select(
        "file_id",
        "path",
        "file_name",
        "modified_at",
        snapshot_key(F.col("file_name")).alias("series_key"),
        snapshot_ts(F.col("file_name")).alias("snapshot_ts"),
    )
    return named.join(profiles, "file_id", "left").select(
        "file_id",
        "path",
        "file_name",
        "modified_at",
        "series_key",
        "snapshot_ts",
        (F.col("series_key").isNotNull() & (F.coalesce(F.col("records"), F.lit(0)) > 0)).alias("is_snapshot"),
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        F.coalesce(F.col("filled_records"), F.lit(0)).alias("filled_records"),
        "data_start",
        (F.coalesce(F.col("filled_records"), F.lit(0)) > 0).alias("too_wide"),
    )


def snapshots(catalog: DataFrame) -> DataFrame:
    """Only the files that count as snapshots."""
    return catalog.where("is_snapshot")


def registered_snapshots(catalog: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Snapshots whose key equals a registered series_key exactly."""
    keys = series_catalog.select("series_key").where(F.col("series_key").isNotNull())
    return snapshots(catalog).join(keys, "series_key", "left_semi")


def _newest() -> Column:
    return F.struct("modified_at", "path")


def choose_latest(registered: DataFrame) -> DataFrame:
    """Per series the snapshot with the greatest (modified_at, path).

    ``max_by`` aggregates map-side, so a series delivered in every run does
    not gather its files in one task.
    """
    chosen = registered.groupBy("series_key").agg(F.max_by(F.struct(*registered.columns), _newest()).alias("s"))
    return chosen.select("s.*")


def require_snapshots(series_catalog: DataFrame, chosen: DataFrame) -> None:
    """Fail, naming each registered series that has no snapshot."""
    missing = series_catalog.select("series_key").join(chosen.select("series_key"), "series_key", "left_anti")
    names = sorted(r.series_key for r in missing.distinct().collect())
    if names:
        raise SeriesInputError("registered series without a snapshot", names)


def require_valid(chosen: DataFrame) -> None:
    """Fail, naming each chosen snapshot without a data start or too wide."""
    bad = chosen.where(F.col("data_start").isNull() | F.col("too_wide")).select(
        "series_key",
        "file_name",
        F.when(F.col("data_start").isNull(), F.lit(NO_DATA_START)).otherwise(F.lit(TOO_WIDE)).alias("reason"),
    )
    problems = sorted(f"{r.series_key} ({r.file_name}: {r.reason})" for r in bad.collect())
    if problems:
        raise SeriesInputError("chosen snapshots that cannot be transformed", problems)


def latest_snapshots(catalog: DataFrame, series_catalog: DataFrame, strict: bool = True) -> DataFrame:
    """The chosen snapshot of each registered series; fails on missing series when strict."""
    chosen = choose_latest(registered_snapshots(catalog, series_catalog))
    if strict:
        require_snapshots(series_catalog, chosen)
    return chosen


def sent_to_records(files: DataFrame) -> DataFrame:
    """``files`` computed once and, if they are few, sent to all tasks, so that a join doesn't move the records."""
    ensure_checkpoint_dir(files.sparkSession)
    fixed = files.checkpoint()
    return F.broadcast(fixed) if fixed.count() <= FEW_FILES else fixed


def only_records_of(files: DataFrame, file_records: DataFrame) -> DataFrame:
    """The records of ``files``, unchanged.

    The range of their ids is looked up first: where records are stored in the order
    of arrival, the scan skips most others.
    """
    ids = sent_to_records(files.select("file_id").distinct())
    span = ids.agg(F.min("file_id"), F.max("file_id")).first()
    return file_records.where(F.col("file_id").between(span[0], span[1])).join(ids, "file_id", "left_semi")


def records_of(files: DataFrame, file_records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The records of the given files, with the files' columns attached.

    The file side is one row per file. Few files are sent to the records, which then
    stay where they are; the records are shuffled only to very many files.
    """
    columns = columns or ["series_key", "file_id"]
    return file_records.join(sent_to_records(files.select(*columns)), "file_id", "inner")


def from_data_start(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records at or after their file's data start; files without one give none."""
    starts = files.select("file_id", "data_start").where(F.col("data_start").isNotNull())
    return records.join(starts, "file_id", "inner").where(F.col("record_no") >= F.col("data_start")).drop("data_start")


def data_start_records(files: DataFrame, file_records: DataFrame) -> DataFrame:
    """Records of ``files`` at or after each file's data start, in one join.

    Files without a data start give no records.

    The cells are tied to the file's data start (null before it, where no
    row survives anyway). A filter on values parsed from them then refers to
    both sides of the join, so Catalyst keeps it above the join and parses
    only the given files' records instead of pushing it down to every record.
    """
    starts = files.select("series_key", "file_id", "data_start").where(F.col("data_start").isNotNull())
    joined = file_records.join(sent_to_records(starts), "file_id", "inner")
    after_start = F.col("record_no") >= F.col("data_start")
    return joined.where(after_start).select(
        *[F.when(after_start, F.col(c)).alias(c) if c.startswith("cell_") else F.col(c) for c in joined.columns if c != "data_start"]
    )


def read_snapshot_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read raw headerless snapshot CSV files as records.

    Returns ``path, file_name, modified_at, record_no, cell_1, cell_2,
    cell_3`` with the explicit three-text-column schema: a filled third cell
    marks a too-wide file. ``multiLine`` keeps each file in one task (quoted
    cells may hold line breaks), so the scan ordinal increases in record
    order within a file; ``record_no`` is its offset from the file's first
    record.
    """
    raw = (
        spark.read.schema(RAW_CSV)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
            F.monotonically_increasing_id().alias("ordinal"),
            "cell_1",
            "cell_2",
            "cell_3",
        )
    )
    first = Window.partitionBy("path")
    return raw.select(
        "path",
        "file_name",
        "modified_at",
        (F.col("ordinal") - F.min("ordinal").over(first)).cast("int").alias("record_no"),
        "cell_1",
        "cell_2",
        "cell_3",
    )
