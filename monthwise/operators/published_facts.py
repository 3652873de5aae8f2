"""What snapshots say about themselves: metadata, release dates, and averages of their own monthly values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.functions import STORAGE_DECIMAL, clean_period_text, coerce_numeric, long_date, null_non_finite, rounded_mean, strip_blank, to_storage_decimal
from monthwise.operators.cleaning import computed_once
from monthwise.sources.storage import ensure_checkpoint_dir

#: What a snapshot's preamble calls the fields of the registry.
METADATA_LABELS = {"series_id": "CDID", "series_name": "Title", "unit": "Unit"}


def labelled_cells(files: DataFrame, file_records: DataFrame, labels: dict[str, str], clean: Column) -> DataFrame:
    """``files`` with the second cell of each file's first record that carries a label; ``clean`` is its first cell.

    Only labelled records reach the join.
    """
    wanted = file_records.select("file_id", "record_no", clean.alias("label"), "cell_2").where(F.col("label").isin(*labels.values()))
    cells = [F.min_by("cell_2", F.when(F.col("label") == label, F.col("record_no"))).alias(name) for name, label in labels.items()]
    return files.join(wanted.join(files.select("file_id"), "file_id", "left_semi").groupBy("file_id").agg(*cells), "file_id", "left")


def registry_update(newest: DataFrame, file_records: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Each key's metadata as its newest snapshot gives it, and whether the registry has it, differs or lacks the key."""
    said = labelled_cells(newest.select("series_key", "file_id"), file_records, METADATA_LABELS, strip_blank(F.col("cell_1")))
    known = series_catalog.select("series_key", F.struct(*[_filled(F.col(name)).alias(name) for name in METADATA_LABELS]).alias("known"))
    said = said.select("series_key", "file_id", *[_filled(F.col(name)).alias(name) for name in METADATA_LABELS]).join(known, "series_key", "left")
    same = F.struct(*METADATA_LABELS).eqNullSafe(F.col("known"))
    status = F.when(F.col("known").isNull(), "new").when(same, "same").otherwise("changed")
    return said.select("series_key", "file_id", *METADATA_LABELS, status.alias("status"))


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def release_calendar(snapshots: DataFrame, file_records: DataFrame) -> DataFrame:
    """Per series and release date, when the next release was promised and when it came.

    Dates are read from each snapshot's preamble; of several snapshots of one release
    the newest counts. A release is overdue if no later one came although it was
    promised for a day before the latest release of any series.
    """
    ensure_checkpoint_dir(snapshots.sparkSession)
    said = labelled_cells(snapshots.select("series_key", "file_id", "modified_at", "path"), file_records, {"release": "Release date", "next": "Next release"}, clean_period_text(F.col("cell_1")))
    release, promised = clean_period_text(F.col("release")), clean_period_text(F.col("next"))
    dated = said.select(
        "series_key", "file_id", "modified_at", "path", F.when(release.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(release, "dd-MM-yyyy")).alias("release_date"), long_date(promised).alias("promised_next")
    ).where("release_date is not null")
    releases = dated.groupBy("series_key", "release_date").agg(F.max_by(F.struct("file_id", "promised_next"), F.struct("modified_at", "path")).alias("newest")).checkpoint()
    latest = releases.agg(F.max("release_date")).scalar()
    following = F.lead("release_date").over(Window.partitionBy("series_key").orderBy("release_date"))
    table = releases.select("series_key", "release_date", "newest.file_id", "newest.promised_next", following.alias("next_release"))
    overdue = F.col("next_release").isNull() & F.coalesce(F.col("promised_next") < latest, F.lit(False))
    return table.withColumns({"days_late": F.date_diff("next_release", "promised_next"), "overdue": overdue})


def check_period_averages(records: DataFrame, monthly: DataFrame) -> DataFrame:
    """Published annual and quarterly figures beside the means of the same file's months.

    ``records`` are all records of the files to check, ``monthly`` their cleaned rows.
    A month counts for its year and its quarter, with its first value unless infinite.
    The difference is given for whole periods only.
    """
    period, published = clean_period_text(F.col("cell_1")), coerce_numeric(F.col("cell_2"))
    said = records.select("series_key", "file_id", "record_no", period.alias("period"), published.alias("number"))
    figures = computed_once(said, "period", "number").withColumn("number", null_non_finite(F.col("number"))).where(
        F.col("period").rlike(r"^[0-9]{4}( [Qq][1-4])?\z") & F.col("number").isNotNull()
    )
    firsts = monthly.groupBy("file_id", "date").agg(F.min_by("value", "record_no").alias("value"))
    months = firsts.select("file_id", "date", to_storage_decimal(null_non_finite(F.col("value"))).alias("value")).where("value is not null")
    year = F.lpad(F.year("date").cast("string"), 4, "0")
    labels = F.explode(F.array(year, F.concat(year, F.lit(" Q"), F.quarter("date"))))
    means = months.select("file_id", "value", labels.alias("label")).groupBy("file_id", "label").agg(
        F.count(F.lit(1)).alias("months"), rounded_mean(F.sum("value"), F.count("value"), STORAGE_DECIMAL).alias("monthly_mean")
    )
    joined = figures.withColumn("label", F.upper("period")).join(means, ["file_id", "label"], "left")
    return joined.select(
        "series_key", "file_id", "record_no", "period", to_storage_decimal(F.col("number")).alias("published"), F.coalesce("months", F.lit(0)).alias("months"), "monthly_mean"
    ).withColumn("difference", F.when(F.col("months") == F.when(F.length("period") == 4, 12).otherwise(3), F.col("published") - F.col("monthly_mean")))
