"""Reports over the long dataset table and the star built from it.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected. The star is rebuilt from the
``long_extract`` lines as the load would build it, so every report reflects
the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators import analysis, quality, star
from monthwise.sources.long_csv import scan_long_lines
from monthwise.sources.tables import read_table


def long_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_long_lines(read_table(spark, folder, "long_extract"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    return star.keep_keyed_rows(long_lines(spark, folder))


def star_of(spark: SparkSession, folder: str) -> star.Star:
    return star.build_star(kept_lines(spark, folder))


def pairs_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comparison_pairs")


def scan_long_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Long dataset lines as text; only an empty field is missing."""
    return long_lines(spark, folder)


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's date text as a date, null when it is not a valid ISO date."""
    return star.with_date_id(long_lines(spark, folder)).select("part_file", "line_no", "date_id")


def keep_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a usable date and a series key."""
    return kept_lines(spark, folder).select("part_file", "line_no", "series_key", "date_id")


def null_non_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of kept lines as doubles, infinities and bad text as null."""
    return star.finite_measures(kept_lines(spark, folder)).select("part_file", "line_no", *star.MEASURES)


def to_storage_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of kept lines as DECIMAL(18,6); an overflow fails the job."""
    return star.storage_measures(kept_lines(spark, folder)).select("part_file", "line_no", *star.MEASURES)


def build_dim_series(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).dim_series


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).dim_date


def dedupe_fact(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).fact_series_values


def fact_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_conflicts(kept_lines(spark, folder))


def quarantine_long_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.quarantine_long_rows(long_lines(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(star_of(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(star_of(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(star_of(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """The tidy view, in date then series order."""
    return analysis.monthly_series(star_of(spark, folder)).orderBy("date_id", "series_key")


def filter_series(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.filter_series(star_of(spark, folder).fact_series_values, pairs_of(spark, folder))


def pivot_pair(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.pivot_pair(star_of(spark, folder), pairs_of(spark, folder))


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The pivot in pair then date order; the sort is the last step."""
    return analysis.sort_report(pivot_pair(spark, folder))


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sort_report(analysis.gap_summary(star_of(spark, folder), pairs_of(spark, folder)))


def biggest_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair the twenty months of largest divergence, largest first."""
    gaps = analysis.gap_summary(star_of(spark, folder), pairs_of(spark, folder))
    return analysis.order_biggest_gaps(analysis.biggest_gaps(gaps))


def pair_self_join(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sort_report(analysis.pair_self_join(star_of(spark, folder), pairs_of(spark, folder)))


def gap_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair, the runs of consecutive months in which the other series stayed below the base."""
    gaps = analysis.gap_summary(star_of(spark, folder), pairs_of(spark, folder))
    return analysis.gap_streaks(gaps).orderBy(*analysis.PAIR_KEY, "start_date")
