"""Single steps of the transform and the load, each over whole input tables.

These are the building blocks the larger jobs chain; exposing each one on
its own lets a data team check a step's output without running the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions import calendar_columns
from monthwise.operators import analysis, star
from monthwise.plans import landing_reports, long_reports

FACT_LINE_COLUMNS = ("part_file", "line_no", "series_key", "date_id", *star.MEASURES)


def project_long(spark: SparkSession, folder: str) -> DataFrame:
    """The long rows in the nine columns of the long dataset, in their fixed order."""
    return landing_reports.long_rows(landing_reports.Landing(spark, folder)).select(*landing_reports.LONG_COLUMNS)


def sort_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """The long rows in series, then date, then record order: the order they are written in."""
    return landing_reports.snapshots_to_long(spark, folder)


def project_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Kept long lines as fact candidates: the key, with date renamed date_id, and the three measures."""
    return star.finite_measures(long_reports.kept_lines(spark, folder)).select(*FACT_LINE_COLUMNS)


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of each kept long line's date."""
    kept = long_reports.kept_lines(spark, folder)
    return kept.select("part_file", "line_no", "date_id", *calendar_columns(F.col("date_id"))[:3])


def flag_month_start(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each kept long line's date is the first of its month."""
    kept = long_reports.kept_lines(spark, folder)
    return kept.select("part_file", "line_no", "date_id", calendar_columns(F.col("date_id"))[3])


def measure_for_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each tidy row of a pair's series with its value under the role it plays in that pair."""
    built = long_reports.star_of(spark, folder)
    roles = analysis.pair_roles(analysis.distinct_pairs(long_reports.pairs_of(spark, folder)))
    tidy = analysis.monthly_series(built).select("series_key", "date_id", "value")
    rows = tidy.join(roles, "series_key", "inner")
    return rows.select(
        *analysis.PAIR_KEY,
        "series_key",
        "date_id",
        F.when(F.col("role") == "base", F.col("value")).alias("inflation_rate"),
        F.when(F.col("role") == "other", F.col("value")).alias("wage_growth"),
    )


def series_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and shared month, the other series minus the base series, in percentage points."""
    gaps = analysis.gap_summary(long_reports.star_of(spark, folder), long_reports.pairs_of(spark, folder))
    return gaps.select(*analysis.PAIR_KEY, "date_id", "wage_minus_inflation")


def gap_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and shared month, the absolute gap the largest-divergence ranking sorts on."""
    gaps = analysis.gap_summary(long_reports.star_of(spark, folder), long_reports.pairs_of(spark, folder))
    return gaps.select(*analysis.PAIR_KEY, "date_id", F.abs("wage_minus_inflation").alias("gap_magnitude"))
